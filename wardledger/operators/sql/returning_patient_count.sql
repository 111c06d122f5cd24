-- Patient groups with more than one numbered receipt in the calendar window.
SELECT CAST(count(*) AS BIGINT) AS returning_patients
FROM (SELECT patient_id FROM receipts WHERE payment_stamp BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59' GROUP BY patient_id HAVING count(receipt_number) > 1) t
