-- Receipt numbers printed on more than one receipt.
SELECT receipt_number,
       CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
       min(payment_stamp) AS first_stamp,
       max(payment_stamp) AS last_stamp
FROM receipts
WHERE receipt_number IS NOT NULL
GROUP BY receipt_number
HAVING count(*) > 1
ORDER BY receipt_number
