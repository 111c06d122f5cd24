-- Services whose names coincide after trimming Unicode white space and lower-casing.
WITH k AS (
    SELECT service_id, name,
           lower(regexp_replace(name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g')) AS normalized_name
    FROM services
), per_name AS (
    SELECT normalized_name, name, count(*) AS n FROM k GROUP BY 1, 2
)
SELECT k.normalized_name,
       CAST(count(DISTINCT k.service_id) AS BIGINT) AS service_count,
       list_sort(list(DISTINCT k.service_id)) AS service_ids,
       list_sort(list(DISTINCT k.name)) AS names,
       max(per_name.n) > 1 AS exact_duplicates
FROM k JOIN per_name ON k.normalized_name = per_name.normalized_name AND k.name = per_name.name
GROUP BY k.normalized_name
HAVING count(DISTINCT k.service_id) > 1
ORDER BY k.normalized_name
