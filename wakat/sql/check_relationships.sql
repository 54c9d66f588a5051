-- Foreign keys of cleansed staging rows with no member in silver's dimensions.
WITH c AS (SELECT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, trim(job_title, ' ') AS job_title,
       trim(job_description, ' ') AS job_description, trim(company_name, ' ') AS company_name,
       array_to_string(list_transform(regexp_extract_all(trim(voivodeship, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS voivodeship, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS city,
       CAST(salary_min AS DECIMAL(12,2)) AS salary_min, CAST(salary_max AS DECIMAL(12,2)) AS salary_max,
       trim(job_url, ' ') AS job_url, trim(category_label, ' ') AS category_label,
       upper(trim(category_tag, ' ')) AS category_tag, created_at, loaded_at
FROM stg_postings),
k AS (SELECT md5(coalesce(company_name, '_dbt_utils_surrogate_key_null_')) AS company_key, coalesce(company_name, '') AS company_sample,
             md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS location_key,
             coalesce(city, '') || ', ' || coalesce(voivodeship, '') AS location_sample,
             md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')) AS category_key,
             coalesce(category_label, '') || ', ' || coalesce(category_tag, '') AS category_sample FROM c),
pc AS (SELECT DISTINCT md5(coalesce(company_name, '_dbt_utils_surrogate_key_null_')) AS key FROM silver_postings),
pl AS (SELECT DISTINCT md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS key FROM silver_postings),
pa AS (SELECT DISTINCT md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')) AS key FROM silver_postings)
SELECT 'company_key' AS fk_column, company_key AS key, min(company_sample) AS sample, count(*) AS n
FROM k WHERE company_key NOT IN (SELECT key FROM pc) GROUP BY 2
UNION ALL
SELECT 'location_key', location_key, min(location_sample), count(*) FROM k WHERE location_key NOT IN (SELECT key FROM pl) GROUP BY 2
UNION ALL
SELECT 'category_key', category_key, min(category_sample), count(*) FROM k WHERE category_key NOT IN (SELECT key FROM pa) GROUP BY 2
