-- Orders, lines and sales per feed by where they end up: in a report, or why not.
WITH orders AS (
    SELECT 'UQ' AS feed, order_no FROM oms_core_order UNION SELECT 'GU', order_no FROM oms_core_order_gu
),
lines AS (
    SELECT 'UQ' AS feed, order_no, applied_detail_retail_price_tax_excluded AS price FROM oms_core_order_detail
    UNION ALL SELECT 'GU', order_no, applied_detail_retail_price_tax_excluded FROM oms_core_order_detail_gu
),
outcomes AS (
    SELECT feed, order_no, CASE
        WHEN (feed, order_no) NOT IN (SELECT (feed, order_no) FROM orders) THEN 'NO_ORDER'
        WHEN (feed, order_no) NOT IN (SELECT (feed, order_no) FROM lines) THEN 'NO_LINES'
        WHEN (feed, order_no) NOT IN (SELECT (feed, order_no) FROM $filter_in_list) THEN 'STATUS'
        WHEN (feed, order_no) IN (SELECT (feed, order_no) FROM $window_orders) THEN 'REPORTED'
        WHEN (feed, order_no) IN (SELECT (feed, order_no) FROM $filter_in_list WHERE order_confirmed_datetime IS NOT NULL) THEN 'BETWEEN_WINDOWS'
        ELSE 'NO_TIME' END AS outcome
    FROM (SELECT feed, order_no FROM orders UNION SELECT feed, order_no FROM lines)
)
SELECT feed, outcome, COUNT(DISTINCT order_no) AS order_count, COUNT(lines.feed) AS line_count, CAST(COALESCE(SUM(price), 0) AS DECIMAL(28, 4)) AS line_sales
FROM outcomes LEFT JOIN lines USING (feed, order_no) GROUP BY ALL
