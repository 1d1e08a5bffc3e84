-- Display item code of every order line; NULL when a part is NULL.
WITH details AS (
    SELECT 'UQ' AS feed, order_no, order_detail_no, g_department_code, l1_item_code, display_color_code,
           display_size_code, display_pattern_length_code, item_name, applied_detail_retail_price_tax_excluded
    FROM oms_core_order_detail
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_detail_no, g_department_code, l1_item_code, display_color_code,
           display_size_code, display_pattern_length_code, item_name, applied_detail_retail_price_tax_excluded
    FROM oms_core_order_detail_gu
)
SELECT feed, order_no, order_detail_no, details.l1_item_code || '-' || details.display_color_code || '-' || details.display_size_code || '-' || details.display_pattern_length_code AS item_code FROM details
