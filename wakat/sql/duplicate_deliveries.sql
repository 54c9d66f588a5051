-- Postings staged more than once in one load.
WITH k AS (SELECT CAST(trim(job_id, ' ') AS BIGINT) AS id, * FROM stg_postings),
d AS (SELECT DISTINCT * FROM k WHERE id IS NOT NULL)
SELECT k.id AS job_id, k.loaded_at, count(*) AS n_rows,
       (SELECT count(*) FROM d WHERE d.id = k.id AND d.loaded_at IS NOT DISTINCT FROM k.loaded_at) AS n_distinct,
       (SELECT count(*) FROM d WHERE d.id = k.id AND d.loaded_at IS NOT DISTINCT FROM k.loaded_at) = 1 AS identical
FROM k WHERE k.id IS NOT NULL GROUP BY k.id, k.loaded_at HAVING count(*) > 1
