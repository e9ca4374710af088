-- One version per change of a product's regular attributes across deliveries.
WITH keyed AS (SELECT * FROM feed_lines WHERE id IS NOT NULL),
per_attr AS (
  SELECT id, delivery_id, attribute_name AS k, max(attribute_value) AS v
  FROM keyed WHERE attribute_name IN ('BodyColorText', 'Ccm', 'City', 'Co2EmissionText', 'ConditionTypeText', 'ConsumptionRatingText', 'ConsumptionTotalText', 'Doors', 'DriveTypeText', 'FirstRegMonth', 'FirstRegYear', 'FuelTypeText', 'Hp', 'InteriorColorText', 'Km', 'Properties', 'Seats', 'TransmissionTypeText', 'WarrantyMonths') GROUP BY 1, 2, 3),
recv AS (SELECT id, delivery_id, max(received_at) AS received_at FROM keyed GROUP BY 1, 2),
snap AS (
  SELECT r.id, r.delivery_id, r.received_at,
    coalesce(list(struct_pack(k := p.k, v := p.v) ORDER BY p.k) FILTER (WHERE p.k IS NOT NULL), []) AS entries
  FROM recv r LEFT JOIN per_attr p ON p.id = r.id AND p.delivery_id = r.delivery_id
  GROUP BY 1, 2, 3),
lagged AS (
  SELECT *, lag(entries) OVER (PARTITION BY id ORDER BY received_at, delivery_id) AS prev,
    row_number() OVER (PARTITION BY id ORDER BY received_at, delivery_id) AS rn
  FROM snap),
kept AS (SELECT * FROM lagged WHERE rn = 1 OR prev IS DISTINCT FROM entries),
versions AS (
  SELECT id, delivery_id, received_at AS valid_from,
    lead(received_at) OVER (PARTITION BY id ORDER BY received_at, delivery_id) AS valid_to, entries
  FROM kept)
SELECT id, delivery_id, valid_from, valid_to, valid_to IS NULL AS is_current, map_from_entries(entries) AS attributes
FROM versions
