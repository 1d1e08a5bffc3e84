SELECT * FROM $flash_report_item
