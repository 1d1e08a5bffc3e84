-- Order rows that a run at $as_of reports, with their lines.
SELECT o.*, d.* EXCLUDE (feed, order_no)
FROM $eligible_orders AS o
JOIN $order_details AS d USING (feed, order_no)
