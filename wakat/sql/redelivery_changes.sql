-- Redeliveries whose pay differs from the previous delivery.
WITH d AS (SELECT DISTINCT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, loaded_at, salary_min, salary_max
           FROM stg_postings WHERE job_id IS NOT NULL AND loaded_at IS NOT NULL),
p AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY job_id, loaded_at
        ORDER BY salary_min DESC NULLS LAST, salary_max DESC NULLS LAST) = 1),
l AS (SELECT job_id, loaded_at, lag(loaded_at) OVER w AS prev_loaded_at, lag(salary_min) OVER w AS prev_salary_min,
             salary_min, lag(salary_max) OVER w AS prev_salary_max, salary_max
      FROM p WINDOW w AS (PARTITION BY job_id ORDER BY loaded_at))
SELECT * FROM l WHERE prev_loaded_at IS NOT NULL
  AND (salary_min IS DISTINCT FROM prev_salary_min OR salary_max IS DISTINCT FROM prev_salary_max)
