-- Per service name and month of ordering: lines, quantity, billed and paid on live lines.
SELECT s.name AS service_name,
       CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(month(o.order_date) AS INTEGER) AS month_number,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(o.full_price) AS DECIMAL(28,2)) AS total_billed,
       CAST(sum(o.amount_paid) AS DECIMAL(28,2)) AS total_amount_paid
FROM order_entries o
JOIN services s ON o.service_id = s.service_id
WHERE o.voided = 0
GROUP BY 1, 2, 3
ORDER BY year DESC NULLS LAST, month_number DESC NULLS LAST, service_name
