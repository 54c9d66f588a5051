-- Fact rows with a NULL job id.
SELECT md5('_dbt_utils_surrogate_key_null_') AS job_posting_key, created_at, job_url
FROM silver_postings WHERE job_id IS NULL
