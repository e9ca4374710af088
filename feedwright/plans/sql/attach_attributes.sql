-- Every feed line with a product key and attribute name, with its product's pivoted attribute columns.
WITH p AS (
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
  FROM feed_lines WHERE id IS NOT NULL GROUP BY id
)
SELECT f.id, f.attribute_name, f.attribute_value, p."BodyColorText", p."Ccm", p."City", p."Co2EmissionText", p."ConditionTypeText", p."ConsumptionRatingText", p."ConsumptionTotalText", p."Doors", p."DriveTypeText", p."FirstRegMonth", p."FirstRegYear", p."FuelTypeText", p."Hp", p."InteriorColorText", p."Km", p."Properties", p."Seats", p."TransmissionTypeText", p."WarrantyMonths"
FROM feed_lines f JOIN p ON p.id = f.id
WHERE f.attribute_name IS NOT NULL
