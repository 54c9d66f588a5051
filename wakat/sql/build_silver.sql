-- Silver after one incremental load: cleansed staging past silver's mark, latest per job id, upserted.
WITH c AS (SELECT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, trim(job_title, ' ') AS job_title,
       trim(job_description, ' ') AS job_description, trim(company_name, ' ') AS company_name,
       array_to_string(list_transform(regexp_extract_all(trim(voivodeship, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS voivodeship, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS city,
       CAST(salary_min AS DECIMAL(12,2)) AS salary_min, CAST(salary_max AS DECIMAL(12,2)) AS salary_max,
       trim(job_url, ' ') AS job_url, trim(category_label, ' ') AS category_label,
       upper(trim(category_tag, ' ')) AS category_tag, created_at, loaded_at
FROM stg_postings),
u AS (SELECT job_id, job_title, job_description, company_name, voivodeship, city, salary_min, salary_max, job_url, category_label, category_tag, created_at, loaded_at FROM c
      WHERE (SELECT max(loaded_at) FROM silver_postings) IS NULL OR loaded_at > (SELECT max(loaded_at) FROM silver_postings)
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY loaded_at DESC NULLS LAST, job_id DESC NULLS LAST, job_title DESC NULLS LAST, job_description DESC NULLS LAST, company_name DESC NULLS LAST,
  voivodeship DESC NULLS LAST, city DESC NULLS LAST, salary_min DESC NULLS LAST, salary_max DESC NULLS LAST,
  job_url DESC NULLS LAST, category_label DESC NULLS LAST, category_tag DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
SELECT job_id, job_title, job_description, company_name, voivodeship, city, salary_min, salary_max, job_url, category_label, category_tag, created_at, loaded_at FROM silver_postings WHERE job_id IS NULL OR job_id NOT IN (SELECT job_id FROM u WHERE job_id IS NOT NULL)
UNION ALL
SELECT job_id, job_title, job_description, company_name, voivodeship, city, salary_min, salary_max, job_url, category_label, category_tag, created_at, loaded_at FROM u
