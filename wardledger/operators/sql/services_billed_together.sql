WITH billed AS (
    SELECT DISTINCT patient_id, order_date::DATE AS day, service_id
    FROM order_entries
    WHERE voided = 0 AND patient_id IS NOT NULL AND order_date IS NOT NULL
      AND service_id IN (SELECT service_id FROM services)
),
days AS (SELECT service_id, count(*) AS n FROM billed GROUP BY 1)
SELECT a.service_id AS service_a,
       b.service_id AS service_b,
       count(*) AS patient_days,
       any_value(da.n) AS patient_days_a,
       any_value(db.n) AS patient_days_b
FROM billed a
JOIN billed b ON a.patient_id = b.patient_id AND a.day = b.day AND a.service_id < b.service_id
JOIN days da ON da.service_id = a.service_id
JOIN days db ON db.service_id = b.service_id
GROUP BY 1, 2
ORDER BY 1, 2
