-- Job ids occurring more than once in the fact.
SELECT job_id, count(*) AS n FROM silver_postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
