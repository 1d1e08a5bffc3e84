-- Every order row's confirmation date in UTC and in Japan time (UTC+9, no daylight saving).
WITH orders AS (
    SELECT 'UQ' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order_gu
)
SELECT feed, order_no, order_confirmed_datetime,
       CAST(order_confirmed_datetime AS DATE) AS confirmed_date,
       CAST(order_confirmed_datetime + INTERVAL 9 HOUR AS DATE) AS local_date
FROM orders
