-- Booked units per window, feed, order and SKU; only the three reportable stock types count.
SELECT window_date, feed, order_no, l3_item_code,
       CAST(SUM(IF(COALESCE(stock_type IN ('CONFIRMED_STOCK', 'STOCK_IN_TRANSIT', 'PRE_ORDER_STOCK'), FALSE), booking_quantity, 0)) AS BIGINT) AS item_quantity
FROM $window_booking_lines
GROUP BY ALL
