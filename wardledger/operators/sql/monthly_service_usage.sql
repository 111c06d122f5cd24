-- Live order lines per service name and calendar month.
SELECT service_name, year, month, services_used_per_month FROM (SELECT s.name AS service_name,
       CAST(year(o.order_date) AS INTEGER) AS year,
       monthname(o.order_date) AS month,
       CAST(count(*) AS BIGINT) AS services_used_per_month,
       month(o.order_date) AS month_number
FROM order_entries o
JOIN services s ON o.service_id = s.service_id
WHERE o.voided = 0
GROUP BY s.name, year(o.order_date), month(o.order_date), monthname(o.order_date))
ORDER BY year DESC NULLS LAST, month_number DESC NULLS LAST, service_name
