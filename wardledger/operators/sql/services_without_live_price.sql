-- Catalogue services with no live price, with their live line counts.
SELECT s.service_id, s.name,
       CAST((SELECT count(*) FROM order_entries o WHERE o.service_id = s.service_id AND o.voided = 0) AS BIGINT) AS live_lines
FROM services s
WHERE NOT EXISTS (SELECT 1 FROM service_prices p WHERE p.service_id = s.service_id AND p.voided = 0)
ORDER BY s.service_id
