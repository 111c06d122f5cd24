-- Registrations with no person record.
SELECT patient_id, date_created, voided
FROM patient
WHERE NOT EXISTS (SELECT 1 FROM person WHERE person.person_id = patient.patient_id)
