-- Stripped colour texts the dictionary cannot translate, with lines and products.
WITH s AS (SELECT replace(attribute_value, ' mét.', '') AS stripped, id FROM feed_lines
           WHERE attribute_name = 'BodyColorText' AND attribute_value IS NOT NULL)
SELECT stripped, count(*) AS lines, count(DISTINCT id) AS products FROM s
WHERE stripped NOT IN (SELECT source FROM colour_terms) GROUP BY stripped
