-- The daily flash report for a run at $as_of, in reading order.
SELECT * EXCLUDE (window_date), TIMESTAMP '$as_of' AS updated_datetime
FROM $window_report
WHERE window_date = CAST(TIMESTAMP '$as_of' + INTERVAL 6 HOUR AS DATE)
ORDER BY business_date NULLS LAST, region_code NULLS LAST, brand_code NULLS LAST, item_price DESC, g_department_code NULLS LAST, l3_item_code NULLS LAST
