-- Per company, ids posted and ids reposted with a different creation time, for companies with at least one repost.
WITH per_id AS (
  SELECT company_name, job_id,
         count(DISTINCT created_at) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) AS n_created
  FROM silver_postings WHERE job_id IS NOT NULL GROUP BY company_name, job_id
)
SELECT company_name, count(*) AS n_ids, count(*) FILTER (WHERE n_created > 1) AS n_reposted,
       count(*) FILTER (WHERE n_created > 1) / count(*) AS repost_share
FROM per_id GROUP BY company_name HAVING count(*) FILTER (WHERE n_created > 1) > 0
