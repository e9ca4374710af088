-- Current wide state of each product: header and supplier of its last line,
-- latest value of each regular attribute ('Null' when absent).
WITH keyed AS (SELECT * FROM feed_lines WHERE id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, attribute_name
    ORDER BY received_at DESC, delivery_id DESC, line_no DESC, attribute_value DESC NULLS LAST) AS rn
  FROM keyed),
head AS (
  SELECT * FROM (
    SELECT id, make_text, type_name, type_name_full, model_text, model_type_text, supplier_id,
      row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC, line_no DESC,
        make_text DESC NULLS LAST, type_name DESC NULLS LAST, type_name_full DESC NULLS LAST,
        model_text DESC NULLS LAST, model_type_text DESC NULLS LAST, supplier_id DESC NULLS LAST) AS hn
    FROM keyed) WHERE hn = 1),
vals AS (
  SELECT id, max(received_at) AS last_received_at,
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'BodyColorText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'BodyColorText') = 0 THEN 'Null' END) AS "BodyColorText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'Ccm' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'Ccm') = 0 THEN 'Null' END) AS "Ccm",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'City' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'City') = 0 THEN 'Null' END) AS "City",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'Co2EmissionText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'Co2EmissionText') = 0 THEN 'Null' END) AS "Co2EmissionText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'ConditionTypeText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'ConditionTypeText') = 0 THEN 'Null' END) AS "ConditionTypeText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'ConsumptionRatingText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'ConsumptionRatingText') = 0 THEN 'Null' END) AS "ConsumptionRatingText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'ConsumptionTotalText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'ConsumptionTotalText') = 0 THEN 'Null' END) AS "ConsumptionTotalText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'Doors' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'Doors') = 0 THEN 'Null' END) AS "Doors",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'DriveTypeText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'DriveTypeText') = 0 THEN 'Null' END) AS "DriveTypeText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'FirstRegMonth' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'FirstRegMonth') = 0 THEN 'Null' END) AS "FirstRegMonth",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'FirstRegYear' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'FirstRegYear') = 0 THEN 'Null' END) AS "FirstRegYear",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'FuelTypeText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'FuelTypeText') = 0 THEN 'Null' END) AS "FuelTypeText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'Hp' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'Hp') = 0 THEN 'Null' END) AS "Hp",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'InteriorColorText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'InteriorColorText') = 0 THEN 'Null' END) AS "InteriorColorText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'Km' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'Km') = 0 THEN 'Null' END) AS "Km",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'Properties' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'Properties') = 0 THEN 'Null' END) AS "Properties",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'Seats' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'Seats') = 0 THEN 'Null' END) AS "Seats",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'TransmissionTypeText' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'TransmissionTypeText') = 0 THEN 'Null' END) AS "TransmissionTypeText",
  coalesce(max(attribute_value) FILTER (WHERE attribute_name = 'WarrantyMonths' AND rn = 1), CASE WHEN count(*) FILTER (WHERE attribute_name = 'WarrantyMonths') = 0 THEN 'Null' END) AS "WarrantyMonths"
  FROM ranked GROUP BY id)
SELECT h.id, h.make_text, h.type_name, h.type_name_full, h.model_text, h.model_type_text,
  v."BodyColorText", v."Ccm", v."City", v."Co2EmissionText", v."ConditionTypeText", v."ConsumptionRatingText", v."ConsumptionTotalText", v."Doors", v."DriveTypeText", v."FirstRegMonth", v."FirstRegYear", v."FuelTypeText", v."Hp", v."InteriorColorText", v."Km", v."Properties", v."Seats", v."TransmissionTypeText", v."WarrantyMonths", h.supplier_id, v.last_received_at
FROM head h JOIN vals v USING (id)
