-- Booking lines with their header fields.
SELECT h.booking_header_id, h.order_no, h.order_cancel_status, d.l3_item_code, d.stock_type, d.booking_quantity,
       d.novelty_item_flag
FROM oms_booking_header h JOIN oms_booking_detail d ON h.booking_header_id = d.booking_header_id
