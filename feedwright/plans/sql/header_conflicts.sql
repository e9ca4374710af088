-- Products whose lines carry more than one distinct header tuple.
SELECT id, count(DISTINCT (make_text, type_name, type_name_full, model_text, model_type_text)) AS headers, count(*) AS lines
FROM feed_lines WHERE id IS NOT NULL GROUP BY id HAVING headers > 1
