-- Per month of payment and payment mode: receipts, distinct payers and amount.
SELECT CAST(year(payment_stamp) AS INTEGER) AS year,
       CAST(month(payment_stamp) AS INTEGER) AS month_number,
       payment_mode,
       CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS payers,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM receipts
GROUP BY 1, 2, 3
ORDER BY year NULLS LAST, month_number NULLS LAST, payment_mode NULLS FIRST
