-- Per supplier: deliveries, lines, products and products with all 19 regular attributes.
WITH d AS (SELECT supplier_id, count(*) AS n FROM deliveries GROUP BY 1),
l AS (SELECT supplier_id, count(*) AS n FROM feed_lines GROUP BY 1),
pp AS (SELECT supplier_id, id, count(DISTINCT attribute_name) FILTER (WHERE attribute_name IN ('BodyColorText', 'Ccm', 'City', 'Co2EmissionText', 'ConditionTypeText', 'ConsumptionRatingText', 'ConsumptionTotalText', 'Doors', 'DriveTypeText', 'FirstRegMonth', 'FirstRegYear', 'FuelTypeText', 'Hp', 'InteriorColorText', 'Km', 'Properties', 'Seats', 'TransmissionTypeText', 'WarrantyMonths')) AS names
       FROM feed_lines WHERE id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT supplier_id, count(*) AS products, count(*) FILTER (WHERE names = 19) AS complete FROM pp GROUP BY 1)
SELECT s.supplier_id, s.supplier_name, coalesce(d.n, 0) AS deliveries, coalesce(l.n, 0) AS lines,
       coalesce(p.products, 0) AS products, coalesce(p.complete, 0) AS complete_products
FROM suppliers s LEFT JOIN d USING (supplier_id) LEFT JOIN l USING (supplier_id) LEFT JOIN p USING (supplier_id)
