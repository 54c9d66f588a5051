-- Every staging row trimmed, title-cased, upper-cased and cast into silver's columns.
SELECT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, trim(job_title, ' ') AS job_title,
       trim(job_description, ' ') AS job_description, trim(company_name, ' ') AS company_name,
       array_to_string(list_transform(regexp_extract_all(trim(voivodeship, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS voivodeship, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS city,
       CAST(salary_min AS DECIMAL(12,2)) AS salary_min, CAST(salary_max AS DECIMAL(12,2)) AS salary_max,
       trim(job_url, ' ') AS job_url, trim(category_label, ' ') AS category_label,
       upper(trim(category_tag, ' ')) AS category_tag, created_at, loaded_at
FROM stg_postings
