-- Confirmation times as text to the whole second.
WITH orders AS (
    SELECT 'UQ' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order_gu
)
SELECT feed, order_no, order_confirmed_datetime,
       strftime(order_confirmed_datetime, '%Y-%m-%d %H:%M:%S') AS confirmed_text
FROM orders
