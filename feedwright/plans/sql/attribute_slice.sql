-- Lines of the FuelTypeText attribute as (id, value); repeats kept.
SELECT id, attribute_value AS "FuelTypeText" FROM feed_lines WHERE attribute_name = 'FuelTypeText'
