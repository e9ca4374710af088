-- The twenty city texts carried by the most products.
WITH p AS (SELECT attribute_value AS city, count(DISTINCT id) AS products FROM feed_lines
           WHERE attribute_name = 'City' AND id IS NOT NULL AND attribute_value IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY products DESC, city ASC) AS INTEGER) AS rank, city, products
FROM p ORDER BY products DESC, city ASC LIMIT 20
