-- Deliveries that flip a product's price-on-request flag.
WITH last_line AS (
  SELECT id, delivery_id, received_at, attribute_value AS hp FROM feed_lines
  WHERE id IS NOT NULL AND attribute_name = 'Hp'
  QUALIFY row_number() OVER (PARTITION BY id, delivery_id ORDER BY received_at DESC, line_no DESC, attribute_value DESC NULLS LAST) = 1),
numbers AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(hp, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS n FROM last_line),
flags AS (
  SELECT id, delivery_id, received_at, CASE WHEN n > 0 THEN 'true' ELSE 'false' END AS price_on_request, hp FROM numbers WHERE n IS NOT NULL),
paired AS (
  SELECT *, lag(delivery_id) OVER w AS previous_delivery_id, lag(hp) OVER w AS previous_hp, lag(price_on_request) OVER w AS previous_flag
  FROM flags WINDOW w AS (PARTITION BY id ORDER BY received_at, delivery_id))
SELECT id, delivery_id, received_at, price_on_request, hp, previous_delivery_id, previous_hp
FROM paired WHERE previous_flag <> price_on_request
