-- Fully Remote / Hybrid / On-site by stems in title and description.
WITH lab AS (SELECT CASE WHEN contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'hybrid')
                 OR contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'hybryd') THEN 'Hybrid'
            WHEN contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'remote')
                 OR contains(lower(coalesce(job_title, '') || ' ' || coalesce(job_description, '')), 'zdaln') THEN 'Fully Remote'
            ELSE 'On-site' END AS work_model FROM silver_postings),
labels AS (SELECT * FROM (VALUES ('Fully Remote'), ('Hybrid'), ('On-site')) t(work_model))
SELECT labels.work_model, count(lab.work_model) AS n,
       CASE WHEN (SELECT count(*) FROM lab) > 0 THEN count(lab.work_model) / (SELECT count(*) FROM lab) END AS share
FROM labels LEFT JOIN lab ON labels.work_model = lab.work_model
GROUP BY labels.work_model
