-- Per registration date: registrations, same-day repeat payers, and their sum.
WITH regs AS (
    SELECT CAST(date_created AS DATE) AS d, count(*) AS n FROM patient WHERE date_created BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59' GROUP BY 1
), rep AS (
    SELECT d, count(DISTINCT patient_id) AS n
    FROM (SELECT patient_id, CAST(payment_stamp AS DATE) AS d FROM receipts WHERE payment_stamp BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59' AND patient_id IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1) t
    GROUP BY d
)
SELECT regs.d AS registration_date,
       CAST(regs.n AS BIGINT) AS total_registrations,
       CAST(coalesce(rep.n, 0) AS BIGINT) AS total_returning_patients,
       CAST(regs.n + coalesce(rep.n, 0) AS BIGINT) AS total_visits
FROM regs LEFT JOIN rep ON regs.d = rep.d
ORDER BY registration_date
