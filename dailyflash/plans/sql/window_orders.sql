-- Reportable order rows with the date on which their window closes: a window ends at 16:59:59,
-- seven hours and a second before the day does, and the next one opens a second later.
SELECT *, CAST(order_confirmed_datetime + INTERVAL 7 HOUR AS DATE) AS window_date
FROM $filter_in_list
WHERE order_confirmed_datetime + INTERVAL 7 HOUR - date_trunc('day', order_confirmed_datetime + INTERVAL 7 HOUR) <= INTERVAL 86399 SECOND
