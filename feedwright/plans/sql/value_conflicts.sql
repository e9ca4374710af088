-- (product, attribute) pairs given with several distinct non-NULL values, and the greatest.
SELECT id, attribute_name, count(DISTINCT attribute_value) AS "values", max(attribute_value) AS kept
FROM feed_lines WHERE id IS NOT NULL AND attribute_name IS NOT NULL AND attribute_value IS NOT NULL
GROUP BY id, attribute_name HAVING count(DISTINCT attribute_value) > 1
