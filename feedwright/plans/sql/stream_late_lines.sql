-- Lines received more than 24 hours after the supplier wrote them.
SELECT delivery_id, line_no, id, supplier_id, (epoch_us(received_at) - epoch_us(sent_at)) / 3600000000.0 AS lag_hours
FROM feed_lines WHERE (epoch_us(received_at) - epoch_us(sent_at)) / 3600000000.0 > 24
