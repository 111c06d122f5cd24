-- Final state of the streamed registrations: per registration date, all and live.
SELECT CAST(date_created AS DATE) AS registration_date, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(*) FILTER (WHERE voided = 0) AS BIGINT) AS live_registrations
FROM patient
GROUP BY 1
ORDER BY 1
