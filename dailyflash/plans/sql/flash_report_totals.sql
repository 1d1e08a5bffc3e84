-- Totals of the report for a run at $as_of at five levels; each SKU's stock counts once in a group.
WITH report AS (
    SELECT s.*, l.level,
           IF(l.level > 0, business_date, NULL) AS day, IF(l.level > 1, region_code, NULL) AS region,
           IF(l.level > 2, brand_code, NULL) AS brand, IF(l.level > 3, g_department_code, NULL) AS department
    FROM $left_join_stock AS s, range(5) AS l (level)
),
totals AS (
    SELECT level, day, region, brand, department, SUM(item_price) AS price, SUM(item_quantity) AS quantity FROM report GROUP BY ALL
),
skus AS (
    SELECT level, day, region, brand, department, any_value(real_stock_qty + backordered_stock_qty) - SUM(item_quantity) AS remaining
    FROM report WHERE real_stock_qty IS NOT NULL GROUP BY level, day, region, brand, department, l3_item_code
),
stock AS (
    SELECT level, day, region, brand, department, SUM(remaining) AS remaining FROM skus GROUP BY ALL
)
SELECT CAST(t.level AS INT) AS level, t.day AS business_date, t.region AS region_code, t.brand AS brand_code, t.department AS g_department_code,
       CAST(t.price AS DECIMAL(28, 2)) AS item_price, CAST(t.quantity AS BIGINT) AS item_quantity, CAST(s.remaining AS BIGINT) AS stock_quantity
FROM totals AS t
LEFT JOIN stock AS s ON t.level = s.level AND t.day IS NOT DISTINCT FROM s.day AND t.region IS NOT DISTINCT FROM s.region
     AND t.brand IS NOT DISTINCT FROM s.brand AND t.department IS NOT DISTINCT FROM s.department
