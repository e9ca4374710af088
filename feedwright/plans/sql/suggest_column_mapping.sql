-- Agreement of every feed column with every target column over published products.
WITH keyed AS (SELECT * FROM feed_lines WHERE id IS NOT NULL),
heads AS (
  SELECT id, make_text, type_name, type_name_full, model_text, model_type_text FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY make_text DESC NULLS LAST, type_name DESC NULLS LAST,
      type_name_full DESC NULLS LAST, model_text DESC NULLS LAST, model_type_text DESC NULLS LAST) AS n
    FROM keyed) WHERE n = 1),
sources AS (
  SELECT id, true AS header, source_column, value
  FROM (UNPIVOT heads ON make_text, type_name, type_name_full, model_text, model_type_text INTO NAME source_column VALUE value)
  UNION ALL
  SELECT id, false, attribute_name, max(attribute_value) FROM keyed WHERE attribute_name IS NOT NULL GROUP BY id, attribute_name),
targets AS (
  SELECT product_key AS id, target_column, target
  FROM (UNPIVOT catalogue ON make, model, model_variant, city, country, color, condition, manufacture_year, manufacture_month,
    mileage, price_on_request, fuel_consumption_unit INTO NAME target_column VALUE target)),
pairs AS (
  SELECT header, source_column, target_column, count(*) AS compared,
    count(*) FILTER (WHERE lower(trim(value, ' ')) = lower(trim(target, ' '))) AS agreed
  FROM sources JOIN targets USING (id) WHERE value <> 'Null' GROUP BY ALL)
SELECT *,
  row_number() OVER (PARTITION BY header, source_column ORDER BY agreed DESC, compared, target_column) = 1
  AND row_number() OVER (PARTITION BY target_column ORDER BY agreed DESC, compared, source_column, header DESC) = 1 AS suggested
FROM pairs WHERE agreed > 0
