-- One row per product with every attribute name of the feed in a map.
WITH keyed AS (SELECT * FROM feed_lines WHERE id IS NOT NULL),
heads AS (
  SELECT * FROM (
    SELECT id, make_text, type_name, type_name_full, model_text, model_type_text,
      row_number() OVER (PARTITION BY id ORDER BY make_text DESC NULLS LAST, type_name DESC NULLS LAST,
        type_name_full DESC NULLS LAST, model_text DESC NULLS LAST, model_type_text DESC NULLS LAST) AS n
    FROM keyed) WHERE n = 1),
names AS (SELECT DISTINCT attribute_name AS k FROM feed_lines WHERE attribute_name IS NOT NULL),
sent AS (SELECT id, attribute_name AS k, max(attribute_value) AS v FROM keyed GROUP BY 1, 2),
filled AS (
  SELECT h.id, n.k, CASE WHEN s.id IS NULL THEN 'Null' ELSE s.v END AS v
  FROM heads h CROSS JOIN names n LEFT JOIN sent s ON s.id = h.id AND s.k = n.k),
maps AS (SELECT id, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS attributes FROM filled GROUP BY id)
SELECT h.id, make_text, type_name, type_name_full, model_text, model_type_text, attributes
FROM heads h JOIN maps USING (id)
