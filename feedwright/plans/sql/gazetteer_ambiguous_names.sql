-- Gazetteer names with records in more than one country, and the country the lookup uses.
WITH g AS (SELECT fields.name AS name, fields.country_code AS cc, file_ord FROM cities WHERE fields.name IS NOT NULL)
SELECT name, list_sort(list(DISTINCT cc) FILTER (WHERE cc IS NOT NULL)) AS countries,
  arg_max(cc, file_ord) AS chosen, count(*) AS records
FROM g GROUP BY name HAVING count(DISTINCT cc) > 1
