-- Colour texts: strip the marker, translate through the dictionary, capitalise each word.
WITH v AS (SELECT DISTINCT attribute_value FROM feed_lines WHERE attribute_name = 'BodyColorText'),
s AS (SELECT attribute_value, replace(attribute_value, ' mét.', '') AS stripped FROM v),
t AS (SELECT s.attribute_value, coalesce(c.target, s.stripped) AS txt FROM s LEFT JOIN colour_terms c ON c.source = s.stripped)
SELECT attribute_value,
  array_to_string(list_transform(string_split(txt, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS color
FROM t
