-- Per attribute: lines, products carrying it and the completeness against all products.
WITH keyed AS (SELECT * FROM feed_lines WHERE id IS NOT NULL),
total AS (SELECT count(DISTINCT id) AS product_total FROM keyed),
per AS (SELECT attribute_name, count(*) AS lines, count(DISTINCT id) AS products
        FROM keyed WHERE attribute_name IS NOT NULL GROUP BY attribute_name)
SELECT attribute_name, lines, products, product_total, product_total - products AS missing,
       product_total = products AS complete, lines - products AS repeated
FROM per, total
