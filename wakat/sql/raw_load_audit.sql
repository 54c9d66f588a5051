-- Per landed file: loads, load times, content changes, first and last load, postings in the latest load.
WITH r AS (SELECT *, coalesce(json_array_length(raw_content, '$.results'), 0) AS n,
                  max(ingested_at) OVER (PARTITION BY file_name) AS last_at FROM jobs_raw)
SELECT file_name, count(*) AS n_loads, count(DISTINCT ingested_at) AS n_times, count(DISTINCT raw_content) > 1 AS replaced,
       min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded,
       CAST(max(n) FILTER (WHERE ingested_at = last_at) AS INTEGER) AS n_results
FROM r GROUP BY file_name
