-- Order lines of both feeds.
SELECT 'UQ' AS feed, * FROM oms_core_order_detail
UNION ALL BY NAME
SELECT 'GU' AS feed, * FROM oms_core_order_detail_gu
