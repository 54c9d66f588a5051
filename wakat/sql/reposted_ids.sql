-- Ids kept more than once in silver with different creation times.
SELECT job_id, count(*) AS n_rows, min(created_at) AS first_created, max(created_at) AS last_created,
       max(loaded_at) AS latest_loaded
FROM silver_postings WHERE job_id IS NOT NULL GROUP BY job_id
HAVING count(DISTINCT created_at) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) > 1
