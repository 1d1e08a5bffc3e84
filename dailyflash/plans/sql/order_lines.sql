-- Order lines of both feeds for a run at $as_of.
SELECT feed, order_no, order_detail_no, region_code, brand_code, g_department_code, business_date, item_code, l3_item_code, item_name, price
FROM $window_lines
WHERE window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE)
