-- Receipts per patient and payment date in the calendar window.
SELECT patient_id, CAST(payment_stamp AS DATE) AS payment_date,
       CAST(count(*) AS BIGINT) AS receipt_rows, CAST(count(receipt_number) AS BIGINT) AS numbered_receipts
FROM receipts WHERE payment_stamp BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'
GROUP BY 1, 2
