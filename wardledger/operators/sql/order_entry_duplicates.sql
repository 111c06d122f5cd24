-- Order line ids stored more than once, and whether their copies are identical.
SELECT order_entry_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT order_entry_id, patient_id, service_id, quantity, full_price, amount_paid, voided, cashier, order_date, created_at, count(*) AS n FROM order_entries GROUP BY ALL) versions
GROUP BY order_entry_id
HAVING sum(n) > 1
