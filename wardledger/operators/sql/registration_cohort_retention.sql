SELECT date_trunc('month', p.date_created)::DATE AS cohort_month,
       datediff('month', p.date_created, r.payment_stamp)::INT AS months_since,
       any_value(c.cohort_size) AS cohort_size,
       count(DISTINCT p.patient_id) AS active_patients,
       count(DISTINCT p.patient_id)::DOUBLE / any_value(c.cohort_size) AS retention
FROM patient p
JOIN receipts r USING (patient_id)
JOIN (
    SELECT date_trunc('month', date_created) AS month, count(*) AS cohort_size
    FROM patient
    WHERE voided = 0
    GROUP BY 1
) c ON c.month = date_trunc('month', p.date_created)
WHERE p.voided = 0 AND datediff('month', p.date_created, r.payment_stamp) >= 0
GROUP BY 1, 2
ORDER BY 1, 2
