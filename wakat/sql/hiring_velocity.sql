-- Postings per creation day with empty days filled, day-over-day change and trailing 7-day mean.
WITH f AS (
  SELECT md5(concat_ws('-', coalesce(CAST(company_name AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS company_key,
         md5(concat_ws('-', coalesce(CAST(city AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                            coalesce(CAST(voivodeship AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS location_key,
         md5(concat_ws('-', coalesce(CAST(category_label AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                            coalesce(CAST(category_tag AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS category_key,
         *
  FROM silver_postings
), co AS (SELECT DISTINCT company_name, md5(concat_ws('-', coalesce(company_name, '_dbt_utils_surrogate_key_null_'))) AS k FROM silver_postings
), lo AS (SELECT DISTINCT city, voivodeship, md5(concat_ws('-', coalesce(city, '_dbt_utils_surrogate_key_null_'), coalesce(voivodeship, '_dbt_utils_surrogate_key_null_'))) AS k FROM silver_postings
), ca AS (SELECT DISTINCT category_label, category_tag, md5(concat_ws('-', coalesce(category_label, '_dbt_utils_surrogate_key_null_'), coalesce(category_tag, '_dbt_utils_surrogate_key_null_'))) AS k FROM silver_postings
), mart AS (
  SELECT f.job_id, f.job_title, f.created_at, co.company_name, lo.city, lo.voivodeship, f.salary_min, f.salary_max,
         CAST((f.salary_min + f.salary_max) * 0.5 AS DECIMAL(12,2)) AS salary_avg, ca.category_label, f.loaded_at,
         f.job_description
  FROM f JOIN co ON f.company_key = co.k JOIN lo ON f.location_key = lo.k JOIN ca ON f.category_key = ca.k
), daily AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n FROM mart WHERE created_at IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM daily), (SELECT max(d) FROM daily), INTERVAL 1 DAY)) AS DATE) AS date_full),
filled AS (SELECT date_full, coalesce(n, 0) AS n FROM days LEFT JOIN daily ON days.date_full = daily.d)
SELECT date_full, CAST(strftime(date_full, '%Y%m%d') AS INTEGER) AS date_key, n,
       n - lag(n) OVER (ORDER BY date_full) AS change,
       avg(n) OVER (ORDER BY date_full ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
