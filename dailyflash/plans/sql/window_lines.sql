-- Order rows of every window with their lines and allocated SKUs; a trading day starts at 18:00 UTC.
SELECT o.window_date, o.feed, o.order_no, d.order_detail_no, upper(o.region_code) AS region_code, upper(o.brand_code) AS brand_code,
       d.g_department_code, CAST(o.order_confirmed_datetime + INTERVAL 6 HOUR AS DATE) AS business_date,
       d.l1_item_code || '-' || d.display_color_code || '-' || d.display_size_code || '-' || d.display_pattern_length_code AS item_code,
       i.l3_item_code, d.item_name, d.applied_detail_retail_price_tax_excluded AS price
FROM $window_orders AS o
JOIN $order_details AS d USING (feed, order_no)
LEFT JOIN (SELECT 'UQ' AS feed, * FROM oms_core_inventory_booking UNION ALL SELECT 'GU' AS feed, * FROM oms_core_inventory_booking_gu) AS i
       USING (feed, order_no, order_detail_no)
