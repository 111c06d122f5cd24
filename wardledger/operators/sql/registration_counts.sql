-- Live registrations since the start of the year, month and week, and on the report day.
SELECT
    CAST(count(*) FILTER (WHERE date_created >= TIMESTAMP '2024-01-01 00:00:00') AS BIGINT) AS this_year,
    CAST(count(*) FILTER (WHERE date_created >= TIMESTAMP '2024-03-01 00:00:00') AS BIGINT) AS this_month,
    CAST(count(*) FILTER (WHERE date_created >= TIMESTAMP '2024-03-11 00:00:00') AS BIGINT) AS this_week,
    CAST(count(*) FILTER (WHERE CAST(date_created AS DATE) = DATE '2024-03-14') AS BIGINT) AS today
FROM patient
WHERE voided = 0
