-- German vehicle conditions recoded; others give NULL.
SELECT attribute_value, CASE attribute_value WHEN 'Neu' THEN 'New' WHEN 'Occasion' THEN 'Used'
  WHEN 'Oldtimer' THEN 'Restored' WHEN 'Vorführmodell' THEN 'Original Condition' END AS condition
FROM (SELECT DISTINCT attribute_value FROM feed_lines WHERE attribute_name = 'ConditionTypeText')
