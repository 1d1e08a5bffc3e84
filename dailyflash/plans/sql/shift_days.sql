-- Every order row's confirmation time a day earlier and a day later.
WITH orders AS (
    SELECT 'UQ' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order_gu
)
SELECT feed, order_no, order_confirmed_datetime,
       order_confirmed_datetime - INTERVAL 1 DAY AS day_before,
       order_confirmed_datetime + INTERVAL 1 DAY AS day_after
FROM orders
