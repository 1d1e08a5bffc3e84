-- Order rows of both feeds confirmed between two times, both inclusive.
WITH orders AS (
    SELECT 'UQ' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order_gu
)
SELECT * FROM orders
WHERE TIMESTAMP '$range_start' <= order_confirmed_datetime AND order_confirmed_datetime <= TIMESTAMP '$range_end'
