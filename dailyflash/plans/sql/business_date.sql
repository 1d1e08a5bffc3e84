-- Trading day of every order row: the UTC date six hours later.
SELECT feed, order_no, order_confirmed_datetime, CAST(order_confirmed_datetime + INTERVAL 6 HOUR AS DATE) AS business_date
FROM (SELECT 'UQ' AS feed, * FROM oms_core_order UNION ALL SELECT 'GU' AS feed, * FROM oms_core_order_gu)
