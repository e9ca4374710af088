-- Feed lines with exact repeats removed.
SELECT DISTINCT * FROM feed_lines
