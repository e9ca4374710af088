-- One row per exact name; the record with the greatest file order wins.
SELECT name, country_code, ord, records FROM (
  SELECT fields.name AS name, fields.country_code AS country_code, file_ord AS ord,
    count(*) OVER (PARTITION BY fields.name) AS records,
    row_number() OVER (PARTITION BY fields.name ORDER BY file_ord DESC) AS rn
  FROM cities WHERE fields.name IS NOT NULL)
WHERE rn = 1
