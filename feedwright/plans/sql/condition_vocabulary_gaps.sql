-- Condition texts outside the four known terms, with lines and products.
SELECT attribute_value, count(*) AS lines, count(DISTINCT id) AS products FROM feed_lines
WHERE attribute_name = 'ConditionTypeText' AND attribute_value IS NOT NULL
  AND attribute_value NOT IN ('Neu', 'Occasion', 'Oldtimer', 'Vorführmodell')
GROUP BY attribute_value
