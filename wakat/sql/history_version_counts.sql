-- Versions, pay changes and openness per posting.
WITH l AS (SELECT job_id, valid_from, valid_to,
                  row_number() OVER w > 1 AND (salary_min IS DISTINCT FROM lag(salary_min) OVER w
                                               OR salary_max IS DISTINCT FROM lag(salary_max) OVER w) AS chg
           FROM posting_history WINDOW w AS (PARTITION BY job_id ORDER BY valid_from))
SELECT job_id, count(*) AS n_versions, min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from,
       bool_or(valid_to IS NULL) AS is_open, count(*) FILTER (WHERE chg) AS n_pay_changes
FROM l GROUP BY job_id
