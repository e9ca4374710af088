-- Consumption texts tagged when they contain 'l/100km'.
SELECT attribute_value, CASE WHEN contains(attribute_value, 'l/100km') THEN 'l_km_consumption' ELSE 'null' END AS fuel_consumption_unit
FROM (SELECT DISTINCT attribute_value FROM feed_lines WHERE attribute_name = 'ConsumptionTotalText')
