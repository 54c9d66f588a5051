-- The 23 data tests on the dimensions and fact built from silver, one status row per test.
WITH f AS (
  SELECT md5(coalesce(CAST(job_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS job_posting_key,
         md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')) AS category_key,
         md5(coalesce(company_name, '_dbt_utils_surrogate_key_null_')) AS company_key,
         md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS location_key, *
  FROM silver_postings),
dc AS (SELECT DISTINCT md5(coalesce(company_name, '_dbt_utils_surrogate_key_null_')) AS company_key, company_name FROM silver_postings),
dl AS (SELECT DISTINCT md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS location_key, city, voivodeship
       FROM silver_postings),
dg AS (SELECT DISTINCT md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')) AS category_key,
       category_label, category_tag FROM silver_postings),
t AS (
  SELECT 'dim_company' AS table_name, 'not_null' AS check_name, 'company_key' AS column_name,
         count(*) FILTER (WHERE company_key IS NULL) AS failures FROM dc
  UNION ALL SELECT 'dim_company', 'unique', 'company_key',
         (SELECT count(*) FROM (SELECT company_key FROM dc WHERE company_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_company', 'expression_is_true', 'company_name',
         count(*) FILTER (WHERE company_name <> trim(company_name, ' ')) FROM dc
  UNION ALL SELECT 'dim_location', 'not_null', 'location_key', count(*) FILTER (WHERE location_key IS NULL) FROM dl
  UNION ALL SELECT 'dim_location', 'unique', 'location_key',
         (SELECT count(*) FROM (SELECT location_key FROM dl WHERE location_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_location', 'expression_is_true', 'city', count(*) FILTER (WHERE city <> trim(city, ' ')) FROM dl
  UNION ALL SELECT 'dim_location', 'accepted_values', 'voivodeship',
         count(*) FILTER (WHERE voivodeship NOT IN ('Dolnośląskie', 'Kujawsko-Pomorskie', 'Lubelskie', 'Lubuskie', 'Łódzkie',
           'Małopolskie', 'Mazowieckie', 'Opolskie', 'Podkarpackie', 'Podlaskie', 'Pomorskie', 'Śląskie',
           'Świętokrzyskie', 'Warmińsko-Mazurskie', 'Wielkopolskie', 'Zachodniopomorskie')) FROM dl
  UNION ALL SELECT 'dim_category', 'not_null', 'category_key', count(*) FILTER (WHERE category_key IS NULL) FROM dg
  UNION ALL SELECT 'dim_category', 'unique', 'category_key',
         (SELECT count(*) FROM (SELECT category_key FROM dg WHERE category_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact', 'not_null', 'job_posting_key', count(*) FILTER (WHERE job_posting_key IS NULL) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'job_id', count(*) FILTER (WHERE job_id IS NULL) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'category_key', count(*) FILTER (WHERE category_key IS NULL) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'company_key', count(*) FILTER (WHERE company_key IS NULL) FROM f
  UNION ALL SELECT 'fact', 'not_null', 'location_key', count(*) FILTER (WHERE location_key IS NULL) FROM f
  UNION ALL SELECT 'fact', 'unique', 'job_posting_key',
         (SELECT count(*) FROM (SELECT job_posting_key FROM f WHERE job_posting_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact', 'unique', 'job_id',
         (SELECT count(*) FROM (SELECT job_id FROM f WHERE job_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact', 'relationships', 'category_key',
         count(*) FILTER (WHERE category_key NOT IN (SELECT category_key FROM dg)) FROM f
  UNION ALL SELECT 'fact', 'relationships', 'company_key',
         count(*) FILTER (WHERE company_key NOT IN (SELECT company_key FROM dc)) FROM f
  UNION ALL SELECT 'fact', 'relationships', 'location_key',
         count(*) FILTER (WHERE location_key NOT IN (SELECT location_key FROM dl)) FROM f
  UNION ALL SELECT 'fact', 'between', 'salary_min', count(*) FILTER (WHERE salary_min < 0) FROM f
  UNION ALL SELECT 'fact', 'quantile_between', 'salary_min',
         CASE WHEN coalesce(quantile_cont(CAST(salary_min AS DOUBLE), 0.95) BETWEEN 57000 AND 5000000, false) THEN 0 ELSE 1 END FROM f
  UNION ALL SELECT 'fact', 'regex', 'job_url',
         count(*) FILTER (WHERE NOT regexp_matches(job_url, '^https://www\.praca\.example/')) FROM f
  UNION ALL SELECT 'fact', 'ordered_pair', 'salary_min', count(*) FILTER (WHERE salary_min > salary_max) FROM f)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
