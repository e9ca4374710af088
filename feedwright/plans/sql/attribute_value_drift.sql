-- Values that a supplier sends for the first time after its first delivery.
WITH arrivals AS (
  SELECT supplier_id, delivery_id, min(received_at) AS received_at FROM feed_lines GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY received_at, delivery_id) AS turn FROM arrivals),
counts AS (
  SELECT supplier_id, attribute_name, attribute_value, delivery_id, r.received_at, turn, count(*) AS lines
  FROM feed_lines f JOIN ranked r USING (supplier_id, delivery_id)
  WHERE attribute_name IS NOT NULL AND attribute_value IS NOT NULL
  GROUP BY supplier_id, attribute_name, attribute_value, delivery_id, r.received_at, turn)
SELECT supplier_id, attribute_name, attribute_value, delivery_id, received_at, lines
FROM counts
QUALIFY turn = min(turn) OVER (PARTITION BY supplier_id, attribute_name, attribute_value) AND turn > 1
