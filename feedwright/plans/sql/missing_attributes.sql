-- Every (product, attribute name) pair that no feed line carries.
WITH ids AS (SELECT DISTINCT id FROM feed_lines WHERE id IS NOT NULL),
names AS (SELECT DISTINCT attribute_name FROM feed_lines WHERE id IS NOT NULL AND attribute_name IS NOT NULL),
present AS (SELECT DISTINCT id, attribute_name FROM feed_lines WHERE id IS NOT NULL AND attribute_name IS NOT NULL)
SELECT i.id, n.attribute_name FROM ids i CROSS JOIN names n
EXCEPT SELECT id, attribute_name FROM present
