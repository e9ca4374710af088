-- Active catalogue products that no feed line mentions.
SELECT product_key, supplier_id, updated_at FROM catalogue
WHERE is_active AND product_key NOT IN (SELECT id FROM feed_lines WHERE id IS NOT NULL)
