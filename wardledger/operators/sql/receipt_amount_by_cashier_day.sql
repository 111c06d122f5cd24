WITH money AS (
    SELECT cashier, payment_stamp AS stamp, 1 AS receipt, amount AS received, 0 AS line, NULL AS billed, NULL AS paid
    FROM receipts
    UNION ALL
    SELECT cashier, created_at, 0, NULL, 1, full_price, amount_paid
    FROM order_entries
)
SELECT cashier,
       stamp::DATE AS transaction_date,
       sum(receipt)::BIGINT AS receipts,
       sum(received)::DECIMAL(28,2) AS total_received,
       sum(line)::BIGINT AS lines,
       sum(billed)::DECIMAL(28,2) AS total_billed,
       sum(paid)::DECIMAL(28,2) AS total_paid
FROM money
WHERE stamp BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'
GROUP BY ALL
ORDER BY cashier NULLS FIRST, transaction_date
