-- The report for run time $as_of with its rank in reading order; rows tied on all six keys share a rank.
SELECT r.*,
       rank() OVER (ORDER BY business_date ASC NULLS LAST, region_code ASC NULLS LAST, brand_code ASC NULLS LAST,
                             item_price DESC NULLS LAST, g_department_code ASC NULLS LAST,
                             l3_item_code ASC NULLS LAST) AS report_rank
FROM $flash_report_item AS r
