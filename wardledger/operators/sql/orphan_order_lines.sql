-- Lines with a service not in the catalogue or a missing or unregistered patient.
SELECT DISTINCT o.order_entry_id, o.patient_id, o.service_id,
       o.service_id NOT IN (SELECT service_id FROM services) AS unknown_service,
       (o.patient_id IS NULL OR o.patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)) AS unknown_patient
FROM order_entries o
WHERE o.service_id NOT IN (SELECT service_id FROM services)
   OR o.patient_id IS NULL
   OR o.patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
