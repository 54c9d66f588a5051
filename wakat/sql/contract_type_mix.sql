-- Current postings by contract type.
WITH k AS (SELECT CAST(trim(job_id, ' ') AS BIGINT) AS id, * FROM stg_postings),
cur AS (SELECT * FROM k WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY
  loaded_at DESC NULLS LAST, job_id DESC NULLS LAST, job_title DESC NULLS LAST, job_description DESC NULLS LAST,
  company_name DESC NULLS LAST, voivodeship DESC NULLS LAST, city DESC NULLS LAST, location_full DESC NULLS LAST,
  salary_min DESC NULLS LAST, salary_max DESC NULLS LAST, job_url DESC NULLS LAST, contract_type DESC NULLS LAST,
  category_label DESC NULLS LAST, category_tag DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
SELECT contract_type, count(*) AS n, count(*) / (SELECT count(*) FROM cur) AS share,
       count(*) FILTER (WHERE salary_min IS NOT NULL OR salary_max IS NOT NULL) / count(*) AS disclosed_share
FROM cur GROUP BY contract_type
