-- Declared against landed line counts per delivery.
WITH p AS (SELECT delivery_id, count(*) AS n FROM feed_lines GROUP BY 1),
r AS (SELECT delivery_id, count(*) AS n FROM feed_json GROUP BY 1),
d AS (
  SELECT d.delivery_id, d.supplier_id, d.declared_lines,
    CAST(CASE d.landing WHEN 'parsed' THEN coalesce(p.n, 0) WHEN 'raw' THEN coalesce(r.n, 0) ELSE 0 END AS BIGINT) AS actual_lines
  FROM deliveries d LEFT JOIN p USING (delivery_id) LEFT JOIN r USING (delivery_id))
SELECT *, CASE WHEN declared_lines IS NULL THEN 'undeclared' WHEN declared_lines = actual_lines THEN 'ok' ELSE 'mismatch' END AS status
FROM d
