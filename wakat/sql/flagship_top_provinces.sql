-- From raw documents alone: stage, cleanse, keep the latest delivery per id, build the mart, top three provinces.
WITH docs AS (SELECT file_name, ingested_at, raw_content, CAST(coalesce(json_array_length(raw_content, '$.results'), 0) AS BIGINT) AS n FROM jobs_raw),
elems AS (SELECT file_name, ingested_at, raw_content, unnest(range(n)) AS i FROM docs),
posts AS (SELECT file_name, ingested_at, CAST(i AS INTEGER) AS pos, json_extract(raw_content, '$.results[' || i || ']') AS p FROM elems), staged AS (
  SELECT CASE json_type(p, '$.id') WHEN 'VARCHAR' THEN json_extract_string(p, '$.id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(p, '$.id') AS VARCHAR) END AS job_id, json_extract_string(p, '$.title') AS job_title,
         json_extract_string(p, '$.description') AS job_description,
         json_extract_string(p, '$.company.display_name') AS company_name,
         json_extract_string(p, '$.location.area[1]') AS voivodeship, json_extract_string(p, '$.location.area[2]') AS city,
         json_extract_string(p, '$.location.display_name') AS location_full,
         CAST(json_extract_string(p, '$.salary_min') AS DOUBLE) AS salary_min,
         CAST(json_extract_string(p, '$.salary_max') AS DOUBLE) AS salary_max,
         json_extract_string(p, '$.redirect_url') AS job_url, json_extract_string(p, '$.contract_type') AS contract_type,
         json_extract_string(p, '$.category.label') AS category_label, json_extract_string(p, '$.category.tag') AS category_tag,
         CAST(regexp_replace(json_extract_string(p, '$.created'), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at,
         ingested_at AS loaded_at
  FROM posts),
c AS (SELECT CAST(trim(job_id, ' ') AS BIGINT) AS job_id, trim(job_title, ' ') AS job_title,
       trim(job_description, ' ') AS job_description, trim(company_name, ' ') AS company_name,
       array_to_string(list_transform(regexp_extract_all(trim(voivodeship, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS voivodeship, array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS city,
       CAST(salary_min AS DECIMAL(12,2)) AS salary_min, CAST(salary_max AS DECIMAL(12,2)) AS salary_max,
       trim(job_url, ' ') AS job_url, trim(category_label, ' ') AS category_label,
       upper(trim(category_tag, ' ')) AS category_tag, created_at, loaded_at
FROM staged),
s AS (SELECT job_id, job_title, job_description, company_name, voivodeship, city, salary_min, salary_max, job_url, category_label, category_tag, created_at, loaded_at FROM c QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY loaded_at DESC NULLS LAST, job_id DESC NULLS LAST, job_title DESC NULLS LAST, job_description DESC NULLS LAST, company_name DESC NULLS LAST,
  voivodeship DESC NULLS LAST, city DESC NULLS LAST, salary_min DESC NULLS LAST, salary_max DESC NULLS LAST,
  job_url DESC NULLS LAST, category_label DESC NULLS LAST, category_tag DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
f AS (SELECT md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS location_key,
             md5(coalesce(company_name, '_dbt_utils_surrogate_key_null_')) AS company_key,
             md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')) AS category_key FROM s),
co AS (SELECT DISTINCT md5(coalesce(company_name, '_dbt_utils_surrogate_key_null_')) AS k FROM s),
lo AS (SELECT DISTINCT md5(coalesce(city, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(voivodeship, '_dbt_utils_surrogate_key_null_')) AS k, city, voivodeship FROM s),
ca AS (SELECT DISTINCT md5(coalesce(category_label, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(category_tag, '_dbt_utils_surrogate_key_null_')) AS k FROM s),
mart AS (SELECT lo.voivodeship FROM f JOIN co ON f.company_key = co.k JOIN lo ON f.location_key = lo.k
         JOIN ca ON f.category_key = ca.k),
g AS (SELECT voivodeship, count(*) AS n FROM mart GROUP BY voivodeship),
r AS (SELECT voivodeship, n, row_number() OVER (ORDER BY n DESC, voivodeship ASC NULLS LAST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, voivodeship, n, n / (SELECT sum(n) FROM g) AS share,
       sum(n) OVER (ORDER BY rank) / (SELECT sum(n) FROM g) AS cum_share
FROM r QUALIFY rank <= 3
