-- Item sales for a run at $as_of with the global stock of their SKU.
SELECT s.*, p.real_stock_qty, p.backordered_stock_qty
FROM $item_sales AS s
LEFT JOIN $stock_position AS p USING (l3_item_code)
