-- The dump with the greatest dump time (ties: greatest name).
SELECT dump_file, max(dumped_at) AS dumped_at, CAST(count(*) AS BIGINT) AS statement_count
FROM dump_statements
GROUP BY dump_file
ORDER BY max(dumped_at) DESC, dump_file DESC
LIMIT 1
