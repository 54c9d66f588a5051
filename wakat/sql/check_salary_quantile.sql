-- The 0.95 quantile of minimum salaries against its bounds.
WITH q AS (SELECT quantile_cont(CAST(salary_min AS DOUBLE), 0.95) AS quantile, count(salary_min) AS n_values
           FROM silver_postings)
SELECT quantile, n_values, coalesce(quantile BETWEEN 57000 AND 5000000, false) AS passed FROM q
