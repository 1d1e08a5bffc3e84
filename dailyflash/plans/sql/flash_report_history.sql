-- The report of every window closing from $first_window to $last_window, as of noon of that date.
SELECT *, window_date + INTERVAL 12 HOUR AS updated_datetime
FROM $window_report
WHERE window_date BETWEEN DATE '$first_window' AND DATE '$last_window'
