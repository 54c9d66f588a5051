-- One type-2 snapshot at 2026-06-01 07:15 of silver as refreshed from staging.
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
  job_url DESC NULLS LAST, category_label DESC NULLS LAST, category_tag DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
silver AS (SELECT job_id, job_title, job_description, company_name, voivodeship, city, salary_min, salary_max, job_url, category_label, category_tag, created_at, loaded_at FROM silver_postings WHERE job_id IS NULL OR job_id NOT IN (SELECT job_id FROM u WHERE job_id IS NOT NULL)
           UNION ALL SELECT job_id, job_title, job_description, company_name, voivodeship, city, salary_min, salary_max, job_url, category_label, category_tag, created_at, loaded_at FROM u),
cur AS (SELECT * FROM silver WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY loaded_at DESC NULLS LAST, job_id DESC NULLS LAST, job_title DESC NULLS LAST, job_description DESC NULLS LAST, company_name DESC NULLS LAST,
  voivodeship DESC NULLS LAST, city DESC NULLS LAST, salary_min DESC NULLS LAST, salary_max DESC NULLS LAST,
  job_url DESC NULLS LAST, category_label DESC NULLS LAST, category_tag DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
closed AS (SELECT * FROM posting_history WHERE valid_to IS NOT NULL),
op AS (SELECT * FROM posting_history WHERE valid_to IS NULL),
last_to AS (SELECT job_id, max(valid_to) AS last_to FROM closed GROUP BY job_id),
old AS (SELECT op.job_id, op.job_title, op.job_description, op.company_name, op.voivodeship, op.city, op.salary_min, op.salary_max, op.job_url, op.category_label, op.category_tag, op.created_at, op.loaded_at, op.scd_id, op.updated_at, op.valid_from,
               CASE WHEN cur.job_id IS NULL THEN TIMESTAMP '2026-06-01 07:15:00'
                    WHEN cur.loaded_at > op.valid_from THEN cur.loaded_at END AS valid_to
        FROM op LEFT JOIN cur ON op.job_id = cur.job_id),
opened AS (SELECT cur.*, CASE WHEN op.job_id IS NOT NULL THEN cur.loaded_at
                              ELSE greatest(cur.loaded_at, coalesce(last_to.last_to, cur.loaded_at)) END AS vf
           FROM cur LEFT JOIN op ON cur.job_id = op.job_id LEFT JOIN last_to ON cur.job_id = last_to.job_id
           WHERE op.job_id IS NULL OR cur.loaded_at > op.valid_from),
new AS (SELECT job_id, job_title, job_description, company_name, voivodeship, city, salary_min, salary_max, job_url, category_label, category_tag, created_at, loaded_at, md5(CAST(job_id AS VARCHAR) || '|' || strftime(vf, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
               loaded_at AS updated_at, vf AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM opened)
SELECT * FROM closed UNION ALL SELECT * FROM old UNION ALL SELECT * FROM new
