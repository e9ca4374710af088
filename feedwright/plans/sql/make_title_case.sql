-- Distinct manufacturer texts and their word-wise title case.
SELECT make_text, array_to_string(list_transform(regexp_extract_all(make_text, '([\s(+\-/]+|[^\s(+\-/]+)'),
    lambda x: CASE WHEN regexp_matches(x, '^[^\s(+\-/]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS make FROM (SELECT DISTINCT make_text FROM feed_lines)
