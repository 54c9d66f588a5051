-- Work-model mix per month of creation.
WITH lab AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CASE WHEN contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'hybrid')
                 OR contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'hybryd') THEN 'Hybrid'
            WHEN contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'remote')
                 OR contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'zdaln') THEN 'Fully Remote'
            ELSE 'On-site' END AS work_model FROM silver_postings),
g AS (SELECT month, work_model, count(*) AS n FROM lab GROUP BY ALL)
SELECT month, work_model, n, n / sum(n) OVER (PARTITION BY month) AS share FROM g
