-- Sales per region, brand, department and SKU for a run at $as_of beside the window a week earlier.
WITH weeks AS (
    SELECT region_code, brand_code, g_department_code, l3_item_code, window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE) AS current,
           item_price, item_quantity
    FROM $window_sales WHERE window_date IN (CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE), CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE) - 7)
),
sums AS (
    SELECT region_code, brand_code, g_department_code, l3_item_code,
           CAST(COALESCE(SUM(item_price) FILTER (WHERE current), 0) AS DECIMAL(28, 2)) AS item_price,
           CAST(COALESCE(SUM(item_price) FILTER (WHERE NOT current), 0) AS DECIMAL(28, 2)) AS last_item_price,
           CAST(COALESCE(SUM(item_quantity) FILTER (WHERE current), 0) AS BIGINT) AS item_quantity,
           CAST(COALESCE(SUM(item_quantity) FILTER (WHERE NOT current), 0) AS BIGINT) AS last_item_quantity
    FROM weeks GROUP BY ALL
)
SELECT region_code, brand_code, g_department_code, l3_item_code, item_price, last_item_price, CAST(item_price - last_item_price AS DECIMAL(28, 2)) AS price_change,
       CASE WHEN last_item_price > 0 THEN 100 * CAST(item_price - last_item_price AS DOUBLE) / CAST(last_item_price AS DOUBLE) END AS change_percent,
       item_quantity, last_item_quantity
FROM sums
