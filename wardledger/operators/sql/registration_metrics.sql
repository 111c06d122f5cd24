-- The registration counts as four labelled rows.
WITH c AS (
    SELECT
        count(*) FILTER (WHERE date_created >= TIMESTAMP '2024-01-01 00:00:00') AS y,
        count(*) FILTER (WHERE date_created >= TIMESTAMP '2024-03-01 00:00:00') AS m,
        count(*) FILTER (WHERE date_created >= TIMESTAMP '2024-03-11 00:00:00') AS w,
        count(*) FILTER (WHERE CAST(date_created AS DATE) = DATE '2024-03-14') AS d
    FROM patient WHERE voided = 0
)
SELECT metric, CAST(count AS BIGINT) AS count FROM (
    SELECT 1 AS ord, 'Registered This Year' AS metric, y AS count FROM c
    UNION ALL SELECT 2, 'Registered This Month', m FROM c
    UNION ALL SELECT 3, 'Registered This Week', w FROM c
    UNION ALL SELECT 4, 'Registered Today', d FROM c
) ORDER BY ord
