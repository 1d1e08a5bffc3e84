-- Booking lines of sold items.
SELECT booking_header_id, l3_item_code, stock_type, booking_quantity, novelty_item_flag
FROM oms_booking_detail WHERE novelty_item_flag = 'N'
