-- Each distinct raw document once, with its top-level count and results length.
WITH d AS (SELECT DISTINCT file_name, ingested_at, raw_content FROM jobs_raw)
SELECT file_name, ingested_at, TRY_CAST(json_extract_string(raw_content, '$.count') AS BIGINT) AS doc_count,
       CAST(coalesce(json_array_length(raw_content, '$.results'), 0) AS INTEGER) AS n_results
FROM d
