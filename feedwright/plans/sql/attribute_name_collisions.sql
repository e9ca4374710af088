-- Attribute names that differ only in case or surrounding white space.
WITH names AS (SELECT attribute_name AS raw, count(*) AS lines FROM feed_lines WHERE attribute_name IS NOT NULL GROUP BY 1)
SELECT lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS folded, list_sort(list(raw)) AS variants, sum(lines) AS lines
FROM names GROUP BY 1 HAVING count(*) > 1
