-- Sales amount and booked units per window, feed and item.
SELECT window_date, feed, business_date, region_code, brand_code, g_department_code, item_code, l3_item_code, item_name,
       CAST(round(COALESCE(SUM(price), 0), 2) AS DECIMAL(18, 2)) AS item_price,
       CAST(COALESCE(SUM(item_quantity), 0) AS BIGINT) AS item_quantity
FROM $window_lines_booked
GROUP BY ALL
