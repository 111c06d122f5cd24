-- The visit histogram, then the number of returning patients.
WITH v AS (SELECT CAST(n AS BIGINT) AS visit_count, CAST(count(patient_id) AS BIGINT) AS patient_count
    FROM (SELECT patient_id, count(*) AS n FROM receipts WHERE payment_stamp BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59' GROUP BY patient_id HAVING count(*) > 1) t
    GROUP BY n)
SELECT visit_count, patient_count, false AS is_total FROM v
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(coalesce(sum(patient_count), 0) AS BIGINT), true FROM v
ORDER BY is_total, visit_count
