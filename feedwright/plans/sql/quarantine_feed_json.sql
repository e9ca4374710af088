-- Raw JSON lines judged: the first failing rule gives the quarantine reason.
WITH l AS (
  SELECT delivery_id, line_no, line,
    CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM feed_json WHERE NOT regexp_matches(line, '^\s*$')
),
f AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract(line, '$.ID') END AS id_json,
    CASE WHEN is_object THEN json_extract_string(line, '$."Attribute Names"') END AS name
  FROM l
),
r AS (
  SELECT delivery_id, line_no,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN id_json IS NULL OR json_type(id_json) = 'NULL' THEN 'no_id'
         WHEN name IS NULL THEN 'no_attribute_name'
         WHEN name NOT IN ('BodyColorText', 'Ccm', 'City', 'Co2EmissionText', 'ConditionTypeText', 'ConsumptionRatingText', 'ConsumptionTotalText', 'Doors', 'DriveTypeText', 'FirstRegMonth', 'FirstRegYear', 'FuelTypeText', 'Hp', 'InteriorColorText', 'Km', 'Properties', 'Seats', 'TransmissionTypeText', 'WarrantyMonths') AND lower(name) IN ('bodycolortext', 'ccm', 'city', 'co2emissiontext', 'conditiontypetext', 'consumptionratingtext', 'consumptiontotaltext', 'doors', 'drivetypetext', 'firstregmonth', 'firstregyear', 'fueltypetext', 'hp', 'interiorcolortext', 'km', 'properties', 'seats', 'transmissiontypetext', 'warrantymonths') THEN 'name_case_collision'
    END AS reason
  FROM f
)
SELECT delivery_id, line_no, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM r
