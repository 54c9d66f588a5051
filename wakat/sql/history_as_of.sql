-- Versions valid at 2026-04-15 12:00.
SELECT job_id, job_title, company_name, voivodeship, city, salary_min, salary_max, category_label, created_at,
       valid_from, valid_to
FROM posting_history
WHERE valid_from <= TIMESTAMP '2026-04-15 12:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-04-15 12:00:00')
