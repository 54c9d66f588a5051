-- Pay revisions of redelivered postings by direction of the salary midpoint, with count, share and change.
WITH changes AS (
  WITH d AS (SELECT DISTINCT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, loaded_at, salary_min, salary_max
             FROM stg_postings WHERE job_id IS NOT NULL AND loaded_at IS NOT NULL),
  p AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY job_id, loaded_at
          ORDER BY salary_min DESC NULLS LAST, salary_max DESC NULLS LAST) = 1),
  l AS (SELECT job_id, loaded_at, lag(loaded_at) OVER w AS prev_loaded_at, lag(salary_min) OVER w AS prev_salary_min,
               salary_min, lag(salary_max) OVER w AS prev_salary_max, salary_max
        FROM p WINDOW w AS (PARTITION BY job_id ORDER BY loaded_at))
  SELECT * FROM l WHERE prev_loaded_at IS NOT NULL
    AND (salary_min IS DISTINCT FROM prev_salary_min OR salary_max IS DISTINCT FROM prev_salary_max)
), c AS (
  SELECT (prev_salary_min + prev_salary_max) / 2 AS pm, (salary_min + salary_max) / 2 AS nm FROM changes
), d AS (
  SELECT nm - pm AS chg,
         CASE WHEN pm IS NULL AND nm IS NOT NULL THEN 'disclosed' WHEN pm IS NOT NULL AND nm IS NULL THEN 'withdrawn'
              WHEN nm > pm THEN 'raised' WHEN nm < pm THEN 'cut' WHEN nm = pm THEN 'same midpoint'
              ELSE 'partial' END AS direction
  FROM c
)
SELECT direction, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       avg(chg) AS mean_change, min(chg) AS min_change, max(chg) AS max_change
FROM d GROUP BY direction
