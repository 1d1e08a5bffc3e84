-- Real and backordered stock per SKU over the whole stock tables.
SELECT l3_item_code,
       CAST(COALESCE(SUM(real_stock_qty), 0) AS BIGINT) AS real_stock_qty,
       CAST(COALESCE(SUM(backordered_stock_qty), 0) AS BIGINT) AS backordered_stock_qty
FROM $case_bucket
GROUP BY l3_item_code
