-- Amount paid and billed per entry date for cashiers 1, 8 and 9.
SELECT CAST(created_at AS DATE) AS transaction_date,
       CAST(sum(amount_paid) AS DECIMAL(28,2)) AS total_paid,
       CAST(sum(full_price) AS DECIMAL(28,2)) AS total_billed
FROM order_entries
WHERE cashier IN ('1', '8', '9') AND created_at BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'
GROUP BY 1
ORDER BY 1
