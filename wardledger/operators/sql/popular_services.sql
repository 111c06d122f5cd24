-- Quantity and amount paid per service name and live price.
SELECT s.name AS service_name,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(o.amount_paid) AS DECIMAL(28,2)) AS total_amount_paid,
       p.price AS service_price,
       p.price_type
FROM order_entries o
JOIN services s ON o.service_id = s.service_id
JOIN service_prices p ON o.service_id = p.service_id AND p.voided = 0
WHERE o.voided = 0
GROUP BY s.name, p.price, p.price_type
ORDER BY total_quantity DESC NULLS LAST, service_name, service_price NULLS FIRST, price_type NULLS FIRST
