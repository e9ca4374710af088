-- Feed city texts looked up verbatim in the gazetteer.
WITH g AS (SELECT name, country_code FROM (
  SELECT fields.name AS name, fields.country_code AS country_code,
    row_number() OVER (PARTITION BY fields.name ORDER BY file_ord DESC) AS rn
  FROM cities WHERE fields.name IS NOT NULL) WHERE rn = 1),
c AS (SELECT DISTINCT attribute_value AS city FROM feed_lines WHERE attribute_name = 'City' AND attribute_value IS NOT NULL)
SELECT c.city, g.name IS NOT NULL AS matched, g.country_code AS country FROM c LEFT JOIN g ON g.name = c.city
