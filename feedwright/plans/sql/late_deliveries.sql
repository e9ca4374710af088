-- Deliveries received more than 24 hours after they were created.
SELECT delivery_id, supplier_id, (epoch_us(received_at) - epoch_us(created_at)) / 3600000000.0 AS lag_hours
FROM deliveries WHERE (epoch_us(received_at) - epoch_us(created_at)) / 3600000000.0 > 24
