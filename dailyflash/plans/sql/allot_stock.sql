-- Each SKU's stock handed out to the orders of a run at $as_of, earliest confirmed first.
WITH orders AS (
    SELECT order_no, MIN(order_confirmed_datetime) AS order_confirmed_datetime
    FROM $window_orders WHERE window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE) GROUP BY order_no
),
ordered AS (
    SELECT order_no, l3_item_code, order_confirmed_datetime, CAST(SUM(booking_quantity) AS BIGINT) AS ordered_quantity
    FROM $join_booking_detail JOIN orders USING (order_no)
    WHERE order_cancel_status IS NULL AND novelty_item_flag = 'N' AND stock_type IN ('CONFIRMED_STOCK', 'STOCK_IN_TRANSIT', 'PRE_ORDER_STOCK')
    GROUP BY ALL HAVING SUM(booking_quantity) > 0
),
served AS (
    SELECT ordered.*, CAST(GREATEST(0, LEAST(ordered_quantity, GREATEST(real_stock_qty + backordered_stock_qty, 0) - COALESCE(SUM(ordered_quantity) OVER (
        PARTITION BY l3_item_code ORDER BY order_confirmed_datetime, order_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS BIGINT) AS served_quantity
    FROM ordered JOIN $stock_position USING (l3_item_code)
)
SELECT order_no, l3_item_code, order_confirmed_datetime, ordered_quantity, served_quantity, ordered_quantity - served_quantity AS short_quantity FROM served
