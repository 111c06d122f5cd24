-- Each person's completed age at the report date and the three bands.
WITH a AS (SELECT person_id, CAST(floor((20240314 - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) / 10000.0) AS INTEGER) AS age FROM person)
SELECT person_id, age,
       CASE WHEN age < 5 THEN 'Under 5' WHEN age BETWEEN 5 AND 9 THEN '5-9' WHEN age BETWEEN 10 AND 14 THEN '10-14' WHEN age BETWEEN 15 AND 19 THEN '15-19' WHEN age BETWEEN 20 AND 24 THEN '20-24' ELSE 'Other' END AS registration_band,
       CASE WHEN age < 5 THEN 'Under 5' WHEN age BETWEEN 6 AND 17 THEN '6-17' WHEN age BETWEEN 18 AND 35 THEN '18-35' WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age > 50 THEN 'Above 50' ELSE 'Unknown' END AS revenue_band,
       CASE WHEN age < 5 THEN 'under_five' WHEN age BETWEEN 5 AND 12 THEN 'under_thirteen' ELSE 'adult' END AS returning_band
FROM a
