-- The order detail table with its declared columns.
SELECT order_no, order_detail_no, g_department_code, l1_item_code, display_color_code, display_size_code,
       display_pattern_length_code, item_name, applied_detail_retail_price_tax_excluded
FROM oms_core_order_detail
