-- The dump whose name sorts last.
SELECT dump_file, max(dumped_at) AS dumped_at, CAST(count(*) AS BIGINT) AS statement_count
FROM dump_statements
GROUP BY dump_file
ORDER BY dump_file DESC
LIMIT 1
