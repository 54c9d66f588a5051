-- Staged deliveries at or before silver's mark that silver lacks.
WITH m AS (SELECT max(loaded_at) AS mark FROM silver_postings),
c AS (SELECT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, created_at, loaded_at, count(*) AS n_rows
      FROM stg_postings, m WHERE loaded_at <= m.mark GROUP BY ALL)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM silver_postings s WHERE s.job_id IS NOT DISTINCT FROM c.job_id
    AND s.created_at IS NOT DISTINCT FROM c.created_at AND s.loaded_at >= c.loaded_at)
