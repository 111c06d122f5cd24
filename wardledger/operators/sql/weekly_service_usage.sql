SELECT s.name AS service_name,
       date_trunc('week', e.order_date)::DATE AS week_start,
       count(*) AS services_used_per_week
FROM order_entries e
JOIN services s USING (service_id)
WHERE e.voided = 0
GROUP BY ALL
ORDER BY week_start DESC NULLS LAST, service_name
