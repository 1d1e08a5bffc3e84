-- Order lines of every window with the booked units of their order and SKU.
SELECT l.*, b.item_quantity
FROM $window_lines AS l
LEFT JOIN $window_booked AS b USING (window_date, feed, order_no, l3_item_code)
