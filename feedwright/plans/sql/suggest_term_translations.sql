-- Unknown colour and condition texts with the term that most products with them were published with.
WITH latest AS (
  SELECT id, attribute_name, attribute_value FROM (
    SELECT *, row_number() OVER (PARTITION BY id, attribute_name
      ORDER BY received_at DESC, delivery_id DESC, line_no DESC, attribute_value DESC NULLS LAST) AS n
    FROM feed_lines WHERE id IS NOT NULL AND attribute_name IN ('BodyColorText', 'ConditionTypeText'))
  WHERE n = 1),
terms AS (
  SELECT id, attribute_name AS source_column,
    CASE attribute_name WHEN 'BodyColorText' THEN replace(attribute_value, ' mét.', '') ELSE attribute_value END AS term
  FROM latest WHERE attribute_value IS NOT NULL),
unknown AS (
  SELECT * FROM terms WHERE term <> 'Null' AND CASE source_column
    WHEN 'BodyColorText' THEN term NOT IN (SELECT source FROM colour_terms)
    ELSE term NOT IN ('Neu', 'Occasion', 'Oldtimer', 'Vorführmodell') END),
voted AS (
  SELECT u.source_column, u.term, CASE source_column WHEN 'ConditionTypeText' THEN c.condition
    ELSE nullif(c.color, array_to_string(list_transform(string_split(u.term, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')) END AS vote
  FROM unknown u LEFT JOIN catalogue c ON c.product_key = u.id),
sums AS (SELECT source_column, term, vote, count(*) AS n FROM voted GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY source_column, term ORDER BY vote IS NULL, n DESC, vote) AS r FROM sums)
SELECT source_column, term, sum(n)::BIGINT AS products, max(vote) FILTER (WHERE r = 1) AS suggestion,
  coalesce(max(n) FILTER (WHERE r = 1 AND vote IS NOT NULL), 0) AS votes, coalesce(sum(n) FILTER (WHERE vote IS NOT NULL), 0)::BIGINT AS all_votes
FROM best GROUP BY source_column, term
