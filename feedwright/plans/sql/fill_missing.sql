-- The long feed plus a 'Null' row per missing (product, attribute) pair.
WITH ids AS (SELECT DISTINCT id FROM feed_lines WHERE id IS NOT NULL),
names AS (SELECT DISTINCT attribute_name FROM feed_lines WHERE id IS NOT NULL AND attribute_name IS NOT NULL),
present AS (SELECT DISTINCT id, attribute_name FROM feed_lines WHERE id IS NOT NULL AND attribute_name IS NOT NULL),
missing AS (SELECT i.id, n.attribute_name FROM ids i CROSS JOIN names n EXCEPT SELECT id, attribute_name FROM present)
SELECT id, attribute_name, attribute_value FROM feed_lines WHERE id IS NOT NULL AND attribute_name IS NOT NULL
UNION ALL
SELECT id, attribute_name, 'Null' FROM missing
