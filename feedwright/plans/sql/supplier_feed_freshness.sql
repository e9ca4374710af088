-- Per supplier: deliveries, first and last arrival, median and longest gap
-- between consecutive arrivals and hours since the last arrival (against the
-- newest arrival of any supplier).
WITH g AS (
  SELECT supplier_id, received_at,
    (epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY supplier_id ORDER BY received_at, delivery_id))) / 3600000000.0 AS gap_hours
  FROM deliveries),
per AS (
  SELECT supplier_id, count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    median(gap_hours) AS median_gap_hours, max(gap_hours) AS max_gap_hours
  FROM g GROUP BY supplier_id),
newest AS (SELECT max(received_at) AS newest FROM deliveries)
SELECT s.supplier_id, s.supplier_name, s.active, coalesce(p.deliveries, 0) AS deliveries,
  p.first_received_at, p.last_received_at, p.median_gap_hours, p.max_gap_hours,
  (epoch_us(n.newest) - epoch_us(p.last_received_at)) / 3600000000.0 AS hours_since_last
FROM suppliers s LEFT JOIN per p ON p.supplier_id = s.supplier_id CROSS JOIN newest n
