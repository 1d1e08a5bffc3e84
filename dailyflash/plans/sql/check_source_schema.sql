-- Required columns of the ten source tables with declared and stored types.
WITH required(table_name, column_name, expected_type) AS (
    VALUES
    ('oms_core_order', 'order_no', 'string'),
    ('oms_core_order', 'order_status', 'string'),
    ('oms_core_order', 'order_confirmed_datetime', 'timestamp_ntz'),
    ('oms_core_order', 'region_code', 'string'),
    ('oms_core_order', 'brand_code', 'string'),
    ('oms_core_order_detail', 'order_no', 'string'),
    ('oms_core_order_detail', 'order_detail_no', 'bigint'),
    ('oms_core_order_detail', 'g_department_code', 'string'),
    ('oms_core_order_detail', 'l1_item_code', 'string'),
    ('oms_core_order_detail', 'display_color_code', 'string'),
    ('oms_core_order_detail', 'display_size_code', 'string'),
    ('oms_core_order_detail', 'display_pattern_length_code', 'string'),
    ('oms_core_order_detail', 'item_name', 'string'),
    ('oms_core_order_detail', 'applied_detail_retail_price_tax_excluded', 'decimal(18,4)'),
    ('oms_core_inventory_booking', 'order_no', 'string'),
    ('oms_core_inventory_booking', 'order_detail_no', 'bigint'),
    ('oms_core_inventory_booking', 'l3_item_code', 'string'),
    ('oms_core_order_gu', 'order_no', 'string'),
    ('oms_core_order_gu', 'order_status', 'string'),
    ('oms_core_order_gu', 'order_confirmed_datetime', 'timestamp_ntz'),
    ('oms_core_order_gu', 'region_code', 'string'),
    ('oms_core_order_gu', 'brand_code', 'string'),
    ('oms_core_order_detail_gu', 'order_no', 'string'),
    ('oms_core_order_detail_gu', 'order_detail_no', 'bigint'),
    ('oms_core_order_detail_gu', 'g_department_code', 'string'),
    ('oms_core_order_detail_gu', 'l1_item_code', 'string'),
    ('oms_core_order_detail_gu', 'display_color_code', 'string'),
    ('oms_core_order_detail_gu', 'display_size_code', 'string'),
    ('oms_core_order_detail_gu', 'display_pattern_length_code', 'string'),
    ('oms_core_order_detail_gu', 'item_name', 'string'),
    ('oms_core_order_detail_gu', 'applied_detail_retail_price_tax_excluded', 'decimal(18,4)'),
    ('oms_core_inventory_booking_gu', 'order_no', 'string'),
    ('oms_core_inventory_booking_gu', 'order_detail_no', 'bigint'),
    ('oms_core_inventory_booking_gu', 'l3_item_code', 'string'),
    ('oms_booking_header', 'booking_header_id', 'bigint'),
    ('oms_booking_header', 'order_no', 'string'),
    ('oms_booking_header', 'order_cancel_status', 'string'),
    ('oms_booking_detail', 'booking_header_id', 'bigint'),
    ('oms_booking_detail', 'l3_item_code', 'string'),
    ('oms_booking_detail', 'stock_type', 'string'),
    ('oms_booking_detail', 'booking_quantity', 'bigint'),
    ('oms_booking_detail', 'novelty_item_flag', 'string'),
    ('oms_stock_header', 'stock_id', 'bigint'),
    ('oms_stock_header', 'l3_item_code', 'string'),
    ('oms_stock_header', 'stock_type', 'string'),
    ('oms_stock_detail', 'stock_id', 'bigint'),
    ('oms_stock_detail', 'stock_status', 'string'),
    ('oms_stock_detail', 'quantity', 'bigint')
),
stored AS (
    SELECT table_name, column_name,
           CASE WHEN data_type = 'VARCHAR' THEN 'string'
                WHEN data_type = 'BIGINT' THEN 'bigint'
                WHEN data_type = 'INTEGER' THEN 'int'
                WHEN data_type = 'DOUBLE' THEN 'double'
                WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                WHEN data_type = 'DATE' THEN 'date'
                WHEN data_type LIKE 'DECIMAL(%' THEN lower(replace(data_type, ' ', ''))
                ELSE lower(data_type) END AS found_type
    FROM information_schema.columns
)
SELECT r.table_name, r.column_name, r.expected_type, s.found_type,
       COALESCE(s.found_type = r.expected_type, false) AS ok
FROM required r LEFT JOIN stored s ON s.table_name = r.table_name AND s.column_name = r.column_name
