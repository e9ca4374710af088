-- Horsepower texts: 'true' above zero, 'false' at or below, NULL when no integer.
WITH v AS (SELECT DISTINCT attribute_value FROM feed_lines WHERE attribute_name = 'Hp'),
n AS (SELECT attribute_value, TRY_CAST(nullif(regexp_extract(attribute_value, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS hp FROM v)
SELECT attribute_value, CASE WHEN hp IS NULL THEN NULL WHEN hp > 0 THEN 'true' ELSE 'false' END AS price_on_request FROM n
