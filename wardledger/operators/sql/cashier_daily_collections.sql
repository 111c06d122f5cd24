-- Per cashier and entry date in the calendar window: lines, billed, paid.
SELECT cashier, CAST(created_at AS DATE) AS transaction_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(full_price) AS DECIMAL(28,2)) AS total_billed,
       CAST(sum(amount_paid) AS DECIMAL(28,2)) AS total_paid
FROM order_entries
WHERE created_at BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'
GROUP BY 1, 2
ORDER BY cashier NULLS FIRST, transaction_date
