-- Distinct non-NULL attribute names, exact text.
SELECT DISTINCT attribute_name FROM feed_lines WHERE attribute_name IS NOT NULL
