-- The twenty companies with the most postings.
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
), g AS (
  SELECT company_name, count(*) AS n, count(DISTINCT voivodeship) AS n_provinces,
         count(*) FILTER (WHERE salary_min IS NOT NULL OR salary_max IS NOT NULL) AS d
  FROM mart WHERE company_name IS NOT NULL GROUP BY company_name),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, company_name ASC) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, company_name, n, n / (SELECT count(*) FROM mart) AS share,
       n_provinces, d / n AS disclosed_share
FROM r WHERE rank <= 20
