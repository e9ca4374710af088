-- Gazetteer records flattened, with their file order.
SELECT file_ord AS ord, fields.name AS name, fields.country_code AS country_code FROM cities
