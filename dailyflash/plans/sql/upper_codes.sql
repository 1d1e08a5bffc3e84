-- Region and brand codes of every order row, upper-cased.
WITH orders AS (
    SELECT 'UQ' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order_gu
)
SELECT feed, order_no, upper(region_code) AS region_code, upper(brand_code) AS brand_code FROM orders
