-- Sales amount and booked units per feed and item for a run at $as_of.
SELECT * EXCLUDE (window_date)
FROM $window_sales
WHERE window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE)
