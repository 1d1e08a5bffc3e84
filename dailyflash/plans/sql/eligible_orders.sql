-- Order rows of both feeds that a run at $as_of reports; from 18:00 on it reports the window closing the next day.
SELECT * EXCLUDE (window_date)
FROM $window_orders
WHERE window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE)
