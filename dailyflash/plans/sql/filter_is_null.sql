-- Live booking headers.
SELECT booking_header_id, order_no, order_cancel_status FROM oms_booking_header WHERE order_cancel_status IS NULL
