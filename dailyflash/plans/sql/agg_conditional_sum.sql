-- Counted booked units per order and SKU over all booking lines, unfiltered.
SELECT h.order_no, d.l3_item_code,
       CAST(SUM(CASE WHEN d.stock_type IN ('CONFIRMED_STOCK', 'STOCK_IN_TRANSIT', 'PRE_ORDER_STOCK')
                     THEN d.booking_quantity ELSE 0 END) AS BIGINT) AS item_quantity
FROM oms_booking_header h JOIN oms_booking_detail d ON h.booking_header_id = d.booking_header_id
GROUP BY h.order_no, d.l3_item_code
