-- Lines and distinct products per supplier in hourly windows of the time the supplier wrote them.
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, sent_at) + INTERVAL 1 HOUR AS window_end,
       supplier_id, count(*) AS lines, count(DISTINCT id) AS products
FROM feed_lines WHERE sent_at IS NOT NULL
GROUP BY 1, 2, 3
