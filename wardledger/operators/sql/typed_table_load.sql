-- Row counts of the six billing tables, every row kept.
SELECT 'person' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM person
UNION ALL SELECT 'patient', count(*) FROM patient
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'service_prices', count(*) FROM service_prices
UNION ALL SELECT 'order_entries', count(*) FROM order_entries
UNION ALL SELECT 'receipts', count(*) FROM receipts
