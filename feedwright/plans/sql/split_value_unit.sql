-- Consumption texts cut at spaces into a value and a unit token.
SELECT attribute_value, string_split(attribute_value, ' ')[1] AS value, string_split(attribute_value, ' ')[2] AS unit
FROM (SELECT DISTINCT attribute_value FROM feed_lines WHERE attribute_name = 'ConsumptionTotalText')
