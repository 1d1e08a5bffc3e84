-- Sold lines of the live bookings of the orders that a run at $as_of reports.
SELECT feed, booking_header_id, order_no, l3_item_code, stock_type, booking_quantity
FROM $window_booking_lines
WHERE window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE)
