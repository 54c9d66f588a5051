-- Postings with a negative minimum salary.
SELECT job_id, created_at, salary_min FROM silver_postings WHERE salary_min < 0
