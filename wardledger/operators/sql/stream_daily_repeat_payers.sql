-- Final state of the streamed repeat payers: per payment date, receipts and repeat payers.
WITH pd AS (
    SELECT CAST(payment_stamp AS DATE) AS payment_date, patient_id, count(*) AS n
    FROM receipts WHERE payment_stamp IS NOT NULL GROUP BY 1, 2
)
SELECT payment_date, CAST(sum(n) AS BIGINT) AS receipt_rows,
       CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND n > 1) AS BIGINT) AS repeat_payers
FROM pd
GROUP BY 1
ORDER BY 1
