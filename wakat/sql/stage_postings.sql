-- Staging rows of the raw documents loaded after staging's newest load.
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
  FROM posts)
SELECT * FROM staged
WHERE (SELECT max(loaded_at) FROM stg_postings) IS NULL OR loaded_at > (SELECT max(loaded_at) FROM stg_postings)
