-- Per delivery with repeats: rows minus distinct rows.
SELECT delivery_id, count(*) - count(DISTINCT (id, make_text, type_name, type_name_full, model_text, model_type_text,
  attribute_name, attribute_value, entity_id, supplier_id, delivery_id, line_no, sent_at, received_at)) AS repeated
FROM feed_lines GROUP BY delivery_id HAVING repeated > 0
