-- Every order line of each feed with its allocated SKU.
WITH details AS (
    SELECT 'UQ' AS feed, order_no, order_detail_no, g_department_code, l1_item_code, display_color_code,
           display_size_code, display_pattern_length_code, item_name, applied_detail_retail_price_tax_excluded
    FROM oms_core_order_detail
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_detail_no, g_department_code, l1_item_code, display_color_code,
           display_size_code, display_pattern_length_code, item_name, applied_detail_retail_price_tax_excluded
    FROM oms_core_order_detail_gu
),
inventory AS (
    SELECT 'UQ' AS feed, order_no, order_detail_no, l3_item_code FROM oms_core_inventory_booking
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_detail_no, l3_item_code FROM oms_core_inventory_booking_gu
)
SELECT d.feed, d.order_no, d.order_detail_no, i.l3_item_code
FROM details d
LEFT JOIN inventory i ON i.feed = d.feed AND i.order_no = d.order_no AND i.order_detail_no = d.order_detail_no
