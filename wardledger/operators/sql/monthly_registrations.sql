-- Registrations per calendar month, live and in total.
SELECT CAST(year(date_created) AS INTEGER) AS year, CAST(month(date_created) AS INTEGER) AS month_number,
       CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(*) FILTER (WHERE voided = 0) AS BIGINT) AS live_registrations
FROM patient
GROUP BY 1, 2
ORDER BY 1, 2
