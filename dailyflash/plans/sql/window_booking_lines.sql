-- Sold lines of live bookings, once for each reportable order row of every window and feed.
SELECT o.window_date, o.feed, b.*
FROM $window_orders AS o
JOIN $join_booking_detail AS b USING (order_no)
WHERE b.order_cancel_status IS NULL AND b.novelty_item_flag = 'N'
