-- Per supplier and regular attribute: share of the supplier's products that carry it.
WITH keyed AS (SELECT * FROM feed_lines WHERE id IS NOT NULL),
prod AS (SELECT supplier_id, count(DISTINCT id) AS products FROM keyed GROUP BY 1),
names AS (SELECT unnest(['BodyColorText', 'Ccm', 'City', 'Co2EmissionText', 'ConditionTypeText', 'ConsumptionRatingText', 'ConsumptionTotalText', 'Doors', 'DriveTypeText', 'FirstRegMonth', 'FirstRegYear', 'FuelTypeText', 'Hp', 'InteriorColorText', 'Km', 'Properties', 'Seats', 'TransmissionTypeText', 'WarrantyMonths']) AS attribute_name),
w AS (SELECT supplier_id, attribute_name, count(DISTINCT id) AS n FROM keyed GROUP BY 1, 2)
SELECT p.supplier_id, n.attribute_name, p.products, coalesce(w.n, 0) AS with_attribute,
       coalesce(w.n, 0) / p.products AS share
FROM prod p CROSS JOIN names n LEFT JOIN w ON w.supplier_id IS NOT DISTINCT FROM p.supplier_id AND w.attribute_name = n.attribute_name
