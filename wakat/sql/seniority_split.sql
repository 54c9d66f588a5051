-- Junior / Mid / Senior by whole words of the lower-cased title.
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
), lab AS (
  SELECT CASE WHEN regexp_matches(lower(job_title), '(^|[^\p{L}\p{N}])(senior|lead|starszy)($|[^\p{L}\p{N}])') THEN 'Senior'
              WHEN regexp_matches(lower(job_title), '(^|[^\p{L}\p{N}])(junior|intern|młodszy)($|[^\p{L}\p{N}])') THEN 'Junior'
              ELSE 'Mid' END AS seniority
  FROM mart
), labels AS (SELECT * FROM (VALUES ('Senior'), ('Mid'), ('Junior')) t(seniority))
SELECT labels.seniority, count(lab.seniority) AS n,
       CASE WHEN (SELECT count(*) FROM lab) > 0 THEN count(lab.seniority) / (SELECT count(*) FROM lab) END AS share
FROM labels LEFT JOIN lab ON labels.seniority = lab.seniority
GROUP BY labels.seniority
