-- Distinct colour texts with every ' mét.' removed.
SELECT attribute_value, replace(attribute_value, ' mét.', '') AS stripped
FROM (SELECT DISTINCT attribute_value FROM feed_lines WHERE attribute_name = 'BodyColorText')
