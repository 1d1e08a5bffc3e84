-- Window close time, 17:00:00, on the date of every order row's confirmation time.
SELECT feed, order_no, order_confirmed_datetime, date_trunc('day', order_confirmed_datetime) + INTERVAL 17 HOUR AS close_on_day
FROM (SELECT 'UQ' AS feed, * FROM oms_core_order UNION ALL SELECT 'GU' AS feed, * FROM oms_core_order_gu)
