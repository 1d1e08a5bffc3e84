-- Confirmation times as Japan wall-clock time (UTC+9, no daylight saving).
WITH orders AS (
    SELECT 'UQ' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order_gu
)
SELECT feed, order_no, order_confirmed_datetime, order_confirmed_datetime + INTERVAL 9 HOUR AS confirmed_jst
FROM orders
