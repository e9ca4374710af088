-- Top-level JSON keys outside the nine known ones, with line and delivery counts.
WITH l AS (
  SELECT delivery_id, line_no, line
  FROM feed_json
  WHERE NOT regexp_matches(line, '^\s*$') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
k AS (SELECT DISTINCT delivery_id, line_no, unnest(json_keys(line)) AS json_key FROM l)
SELECT json_key, count(*) AS lines, count(DISTINCT delivery_id) AS deliveries
FROM k
WHERE json_key NOT IN ('ID', 'MakeText', 'TypeName', 'TypeNameFull', 'ModelText', 'ModelTypeText', 'Attribute Names', 'Attribute Values', 'entity_id')
GROUP BY json_key
