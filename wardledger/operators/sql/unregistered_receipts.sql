-- Receipts whose patient is NULL or not registered, and whether a person row exists.
SELECT r.receipt_id, r.patient_id, r.payment_stamp,
       coalesce(r.patient_id IN (SELECT person_id FROM person WHERE person_id IS NOT NULL), false) AS has_person
FROM receipts r
WHERE r.patient_id IS NULL OR r.patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
