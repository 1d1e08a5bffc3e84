-- Stock quantities with the SKU and type of their record.
SELECT h.stock_id, h.l3_item_code, h.stock_type, d.stock_status, d.quantity
FROM oms_stock_header h JOIN oms_stock_detail d ON h.stock_id = d.stock_id
