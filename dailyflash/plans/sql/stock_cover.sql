-- Remaining stock per SKU for a run at $as_of and the days it lasts at the rate of the last seven windows.
WITH run AS (
    SELECT CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE) AS last_window
),
orders AS (
    SELECT order_no, bool_or(window_date = last_window) AS current
    FROM $window_orders, run WHERE window_date BETWEEN last_window - 6 AND last_window GROUP BY order_no
),
units AS (
    SELECT l3_item_code, COALESCE(SUM(booking_quantity) FILTER (WHERE current), 0) AS window_units, COALESCE(SUM(booking_quantity), 0) AS recent_units
    FROM $join_booking_detail JOIN orders USING (order_no)
    WHERE order_cancel_status IS NULL AND novelty_item_flag = 'N' AND stock_type IN ('CONFIRMED_STOCK', 'STOCK_IN_TRANSIT', 'PRE_ORDER_STOCK')
    GROUP BY l3_item_code
),
cover AS (
    SELECT l3_item_code, CAST(COALESCE(window_units, 0) AS BIGINT) AS window_units, CAST(COALESCE(recent_units, 0) AS BIGINT) AS recent_units,
           CAST(real_stock_qty + backordered_stock_qty - COALESCE(window_units, 0) AS BIGINT) AS remaining_stock
    FROM units FULL JOIN $stock_position USING (l3_item_code) WHERE l3_item_code IS NOT NULL
)
SELECT *, CASE WHEN remaining_stock <= 0 THEN 0 WHEN recent_units > 0 THEN 7 * remaining_stock / recent_units END AS days_left FROM cover
