-- Per attribute: lines, NULL, filler and empty values, distinct values and longest text.
SELECT attribute_name,
  count(*) AS lines,
  count(*) FILTER (WHERE attribute_value IS NULL) AS null_values,
  count(*) FILTER (WHERE attribute_value IN ('Null', 'null')) AS filler_values,
  count(*) FILTER (WHERE attribute_value = '') AS empty_values,
  count(DISTINCT attribute_value) AS distinct_values,
  CAST(max(length(attribute_value)) AS INTEGER) AS max_length
FROM feed_lines WHERE attribute_name IS NOT NULL GROUP BY attribute_name
