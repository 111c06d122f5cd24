-- The four meanings of returning patient, side by side.
WITH w AS (SELECT * FROM receipts WHERE payment_stamp BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'),
per AS (SELECT patient_id, count(*) AS n, count(receipt_number) AS numbered FROM w GROUP BY patient_id),
reg AS (SELECT DISTINCT pa.patient_id FROM patient pa JOIN person pe ON pa.patient_id = pe.person_id),
day AS (SELECT patient_id FROM w WHERE patient_id IS NOT NULL GROUP BY patient_id, CAST(payment_stamp AS DATE) HAVING count(*) > 1)
SELECT
    CAST((SELECT count(*) FROM per WHERE numbered > 1) AS BIGINT) AS numbered,
    CAST((SELECT count(*) FROM per WHERE patient_id IS NOT NULL AND n > 1 AND patient_id IN (SELECT patient_id FROM reg)) AS BIGINT) AS registered,
    CAST((SELECT count(*) FROM per WHERE patient_id IS NOT NULL AND n > 1) AS BIGINT) AS any_receipts,
    CAST((SELECT count(DISTINCT patient_id) FROM day) AS BIGINT) AS same_day
