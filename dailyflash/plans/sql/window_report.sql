-- Report rows of every window: sales with the stock that is left.
SELECT s.window_date, s.business_date, s.region_code, s.brand_code, s.g_department_code, s.item_code, s.l3_item_code, s.item_name,
       s.item_price, s.item_quantity, p.real_stock_qty + p.backordered_stock_qty - s.item_quantity AS stock_quantity
FROM $window_sales AS s
LEFT JOIN $stock_position AS p USING (l3_item_code)
