-- All-time billed, paid and unpaid amounts per patient over live lines.
SELECT patient_id,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(full_price) AS DECIMAL(28,2)) AS billed,
       CAST(sum(amount_paid) AS DECIMAL(28,2)) AS paid,
       CAST(sum(full_price) - sum(amount_paid) AS DECIMAL(29,2)) AS balance,
       CAST(count(*) FILTER (WHERE amount_paid < full_price) AS BIGINT) AS lines_owing
FROM order_entries
WHERE voided = 0 AND patient_id IS NOT NULL
GROUP BY patient_id
