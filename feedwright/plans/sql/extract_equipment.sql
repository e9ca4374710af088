-- Every quoted item of each product's latest equipment list.
WITH lists AS (
  SELECT id, attribute_value, row_number() OVER (PARTITION BY id
    ORDER BY received_at DESC, delivery_id DESC, line_no DESC, attribute_value DESC NULLS LAST) AS n
  FROM feed_lines WHERE id IS NOT NULL AND attribute_name = 'Properties')
SELECT DISTINCT id, item
FROM (SELECT id, unnest(regexp_extract_all(attribute_value, '"([^"]*)"', 1)) AS item FROM lists WHERE n = 1)
WHERE item <> ''
