-- One row per element of every raw document's results array, with the element's id as text.
WITH docs AS (SELECT file_name, ingested_at, raw_content, CAST(coalesce(json_array_length(raw_content, '$.results'), 0) AS BIGINT) AS n FROM jobs_raw),
elems AS (SELECT file_name, ingested_at, raw_content, unnest(range(n)) AS i FROM docs),
posts AS (SELECT file_name, ingested_at, CAST(i AS INTEGER) AS pos, json_extract(raw_content, '$.results[' || i || ']') AS p FROM elems)
SELECT file_name, ingested_at, pos, CASE json_type(p, '$.id') WHEN 'VARCHAR' THEN json_extract_string(p, '$.id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(p, '$.id') AS VARCHAR) END AS job_id FROM posts
