-- Posting fact with hashed keys.
SELECT md5(coalesce(CAST(job_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS job_posting_key,
       md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')) AS category_key,
       md5(coalesce(company_name, '_dbt_utils_surrogate_key_null_')) AS company_key,
       md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS location_key,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key,
       job_id, job_title, salary_min, salary_max, job_description, job_url, loaded_at, created_at
FROM silver_postings
