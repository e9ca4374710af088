-- Raw JSON lines parsed into the nine fields; strings decoded, numbers as written.
WITH l AS (
  SELECT delivery_id, line_no, line,
    CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM feed_json WHERE NOT regexp_matches(line, '^\s*$')
)
SELECT delivery_id, line_no,
  CASE WHEN is_object AND json_type(json_extract(line, '$."ID"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."ID"') END AS ID,
  CASE WHEN is_object AND json_type(json_extract(line, '$."MakeText"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."MakeText"') END AS MakeText,
  CASE WHEN is_object AND json_type(json_extract(line, '$."TypeName"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."TypeName"') END AS TypeName,
  CASE WHEN is_object AND json_type(json_extract(line, '$."TypeNameFull"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."TypeNameFull"') END AS TypeNameFull,
  CASE WHEN is_object AND json_type(json_extract(line, '$."ModelText"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."ModelText"') END AS ModelText,
  CASE WHEN is_object AND json_type(json_extract(line, '$."ModelTypeText"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."ModelTypeText"') END AS ModelTypeText,
  CASE WHEN is_object AND json_type(json_extract(line, '$."Attribute Names"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."Attribute Names"') END AS attribute_names,
  CASE WHEN is_object AND json_type(json_extract(line, '$."Attribute Values"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."Attribute Values"') END AS attribute_values,
  CASE WHEN is_object AND json_type(json_extract(line, '$."entity_id"')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract_string(line, '$."entity_id"') END AS entity_id
FROM l
