-- Booked units per feed, order and SKU for a run at $as_of.
SELECT * EXCLUDE (window_date)
FROM $window_booked
WHERE window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE)
