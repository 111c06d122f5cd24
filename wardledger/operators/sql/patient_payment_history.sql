-- Per paying patient: receipts, numbered receipts, payment days, first and last payment, total.
SELECT patient_id,
       CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(receipt_number) AS BIGINT) AS numbered_receipts,
       CAST(count(DISTINCT CAST(payment_stamp AS DATE)) AS BIGINT) AS payment_days,
       min(payment_stamp) AS first_payment,
       max(payment_stamp) AS last_payment,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM receipts
WHERE patient_id IS NOT NULL
GROUP BY patient_id
