-- Per (product, attribute): the last line by arrival order; ties to the greatest value.
SELECT id, attribute_name, attribute_value, delivery_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, attribute_name
    ORDER BY received_at DESC, delivery_id DESC, line_no DESC, attribute_value DESC NULLS LAST) AS rn
  FROM feed_lines WHERE id IS NOT NULL AND attribute_name IS NOT NULL)
WHERE rn = 1
