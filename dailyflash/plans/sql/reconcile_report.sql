-- Per feed and window: reported sales and units beside the orders' lines and bookings, each counted once.
WITH orders AS (
    SELECT DISTINCT feed, window_date, order_no FROM $window_orders
),
lines AS (
    SELECT feed, window_date, COUNT(DISTINCT o.order_no) AS order_count, COUNT(DISTINCT o.order_no) FILTER (WHERE d.order_no IS NULL) AS without_lines,
           SUM(d.applied_detail_retail_price_tax_excluded) AS line_sales
    FROM orders AS o LEFT JOIN (SELECT feed AS of, * EXCLUDE (feed) FROM $order_details) AS d ON d.of = o.feed AND d.order_no = o.order_no
    GROUP BY feed, window_date
),
booked AS (
    SELECT feed, window_date, SUM(booking_quantity) AS units
    FROM orders JOIN $join_booking_detail USING (order_no)
    WHERE order_cancel_status IS NULL AND novelty_item_flag = 'N' AND stock_type IN ('CONFIRMED_STOCK', 'STOCK_IN_TRANSIT', 'PRE_ORDER_STOCK')
    GROUP BY feed, window_date
),
reported AS (
    SELECT feed, window_date, SUM(price) AS sales FROM $window_lines GROUP BY feed, window_date
),
sold AS (
    SELECT feed, window_date, SUM(item_quantity) AS units FROM $window_sales GROUP BY feed, window_date
)
SELECT feed, window_date, order_count, without_lines AS orders_without_lines,
       CAST(COALESCE(line_sales, 0) AS DECIMAL(28, 4)) AS line_sales, CAST(COALESCE(r.sales, 0) AS DECIMAL(28, 4)) AS report_sales,
       CAST(COALESCE(b.units, 0) AS BIGINT) AS booked_units, CAST(COALESCE(s.units, 0) AS BIGINT) AS report_units
FROM lines LEFT JOIN reported AS r USING (feed, window_date) LEFT JOIN booked AS b USING (feed, window_date) LEFT JOIN sold AS s USING (feed, window_date)
