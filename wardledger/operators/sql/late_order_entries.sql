-- Lines entered more than 24 hours after they were ordered.
SELECT DISTINCT order_entry_id, order_date, created_at,
       CAST(floor(date_diff('microsecond', order_date, created_at) / 86400000000.0) AS BIGINT) AS delay_days
FROM order_entries
WHERE order_date IS NOT NULL AND date_diff('microsecond', order_date, created_at) > 86400000000
