SELECT * FROM $stock_position
