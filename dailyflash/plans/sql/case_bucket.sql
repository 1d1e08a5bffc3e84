-- Joined stock rows with the part of their quantity that is real stock and that is backordered stock.
WITH bucket (stock_type, stock_status, real, backordered) AS (
    VALUES ('CONFIRMED_STOCK', 'AVAILABLE_STOCK', 1, 0), ('CONFIRMED_STOCK', 'LAYAWAY_STOCK', 1, 0),
           ('STOCK_IN_TRANSIT', 'AVAILABLE_STOCK', 0, 1), ('PRE_ORDER_STOCK', 'AVAILABLE_STOCK', 0, 1)
)
SELECT s.*, IF(b.real = 1, s.quantity, 0) AS real_stock_qty, IF(b.backordered = 1, s.quantity, 0) AS backordered_stock_qty
FROM $join_stock_detail AS s
LEFT JOIN bucket AS b USING (stock_type, stock_status)
