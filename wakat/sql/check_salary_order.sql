-- Postings whose minimum salary exceeds their maximum.
SELECT job_id, salary_min, salary_max FROM silver_postings WHERE salary_min > salary_max
