-- Stage three over stage two: consumption text split into value and unit.
WITH n AS (
WITH p AS (
WITH keyed AS (
  SELECT * FROM feed_lines WHERE id IS NOT NULL
),
header AS (
  SELECT id, make_text, type_name, type_name_full, model_text, model_type_text
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY make_text DESC NULLS LAST, type_name DESC NULLS LAST, type_name_full DESC NULLS LAST,
               model_text DESC NULLS LAST, model_type_text DESC NULLS LAST) AS rn
    FROM keyed)
  WHERE rn = 1
),
attrs AS (
  SELECT id,
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'BodyColorText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'BodyColorText') END AS "BodyColorText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'Ccm') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'Ccm') END AS "Ccm",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'City') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'City') END AS "City",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'Co2EmissionText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'Co2EmissionText') END AS "Co2EmissionText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'ConditionTypeText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'ConditionTypeText') END AS "ConditionTypeText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'ConsumptionRatingText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'ConsumptionRatingText') END AS "ConsumptionRatingText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'ConsumptionTotalText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'ConsumptionTotalText') END AS "ConsumptionTotalText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'Doors') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'Doors') END AS "Doors",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'DriveTypeText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'DriveTypeText') END AS "DriveTypeText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'FirstRegMonth') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'FirstRegMonth') END AS "FirstRegMonth",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'FirstRegYear') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'FirstRegYear') END AS "FirstRegYear",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'FuelTypeText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'FuelTypeText') END AS "FuelTypeText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'Hp') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'Hp') END AS "Hp",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'InteriorColorText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'InteriorColorText') END AS "InteriorColorText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'Km') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'Km') END AS "Km",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'Properties') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'Properties') END AS "Properties",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'Seats') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'Seats') END AS "Seats",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'TransmissionTypeText') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'TransmissionTypeText') END AS "TransmissionTypeText",
  CASE WHEN count(*) FILTER (WHERE attribute_name = 'WarrantyMonths') = 0 THEN 'Null'
       ELSE max(attribute_value) FILTER (WHERE attribute_name = 'WarrantyMonths') END AS "WarrantyMonths"
  FROM keyed
  GROUP BY id
)
SELECT h.id, h.make_text, h.type_name, h.type_name_full, h.model_text, h.model_type_text,
  a."BodyColorText", a."Ccm", a."City", a."Co2EmissionText", a."ConditionTypeText", a."ConsumptionRatingText", a."ConsumptionTotalText", a."Doors", a."DriveTypeText", a."FirstRegMonth", a."FirstRegYear", a."FuelTypeText", a."Hp", a."InteriorColorText", a."Km", a."Properties", a."Seats", a."TransmissionTypeText", a."WarrantyMonths"
FROM header h JOIN attrs a ON a.id = h.id
),
c AS (
  SELECT p.*, coalesce(t.target, replace(p."BodyColorText", ' mét.', '')) AS colour_text
  FROM p LEFT JOIN colour_terms t ON t.source = replace(p."BodyColorText", ' mét.', '')
)
SELECT p.id, CASE WHEN p.make_text IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(p.make_text, '([\s(+\-/]+|[^\s(+\-/]+)'),
    lambda x: CASE WHEN regexp_matches(x, '^[^\s(+\-/]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS make_text,
  p.type_name, p.type_name_full, p.model_text, p.model_type_text,
  p."Ccm", p."City", p."Co2EmissionText", p."ConditionTypeText", p."ConsumptionRatingText", p."ConsumptionTotalText", p."Doors", p."DriveTypeText", p."FirstRegMonth", p."FirstRegYear", p."FuelTypeText", p."InteriorColorText", p."Km", p."Properties", p."Seats", p."TransmissionTypeText", p."WarrantyMonths",
  array_to_string(list_transform(string_split(p.colour_text, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS "Color",
  CASE WHEN contains(p."ConsumptionTotalText", 'l/100km') THEN 'l_km_consumption' ELSE 'null' END AS fuel_consumption_unit,
  CASE WHEN TRY_CAST(nullif(regexp_extract(p."Hp", '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN NULL
       WHEN TRY_CAST(nullif(regexp_extract(p."Hp", '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) > 0 THEN 'true' ELSE 'false' END AS price_on_request
FROM c p
)
SELECT id, make_text, type_name, type_name_full, model_text, model_type_text,
  "Ccm", "City", "Co2EmissionText", "ConditionTypeText", "ConsumptionRatingText", "Doors", "DriveTypeText", "FirstRegMonth", "FirstRegYear", "FuelTypeText", "InteriorColorText", "Km", "Properties", "Seats", "TransmissionTypeText", "WarrantyMonths", "Color", fuel_consumption_unit, price_on_request,
  string_split("ConsumptionTotalText", ' ')[1] AS "ex_tracted_value_ConsumptionTotalText",
  string_split("ConsumptionTotalText", ' ')[2] AS "ex_tracted_unit_ConsumptionTotalText"
FROM n
