-- Order rows of both feeds with a reportable status, at any time.
WITH orders AS (
    SELECT 'UQ' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order
    UNION ALL
    SELECT 'GU' AS feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code FROM oms_core_order_gu
)
SELECT * FROM orders WHERE order_status IN ('ORDER_ACCEPTANCE', 'SHIPMENT_PENDING', 'ORDER_CONFIRMATION', 'SHIPMENT_ORDER_WAIT',
                             'SHIPMENT_ORDERED', 'SHIPMENT_CONFIRMED', 'DELIVERY_COMPLETE')
