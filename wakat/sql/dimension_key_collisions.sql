-- Location and category keys shared by more than one distinct member of silver and cleansed staging.
WITH c AS (SELECT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, trim(job_title, ' ') AS job_title,
       trim(job_description, ' ') AS job_description, trim(company_name, ' ') AS company_name,
       array_to_string(list_transform(regexp_extract_all(trim(voivodeship, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS voivodeship, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS city,
       CAST(salary_min AS DECIMAL(12,2)) AS salary_min, CAST(salary_max AS DECIMAL(12,2)) AS salary_max,
       trim(job_url, ' ') AS job_url, trim(category_label, ' ') AS category_label,
       upper(trim(category_tag, ' ')) AS category_tag, created_at, loaded_at
FROM stg_postings),
loc AS (SELECT DISTINCT city, voivodeship FROM (SELECT city, voivodeship FROM silver_postings UNION ALL SELECT city, voivodeship FROM c)),
cat AS (SELECT DISTINCT category_label, category_tag FROM (SELECT category_label, category_tag FROM silver_postings
        UNION ALL SELECT category_label, category_tag FROM c))
SELECT 'location' AS dimension, md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS key, count(*) AS n_members
FROM loc GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'category', md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')), count(*)
FROM cat GROUP BY 2 HAVING count(*) > 1
