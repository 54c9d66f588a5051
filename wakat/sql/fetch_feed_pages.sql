-- Every planned page of every run with its posting count, or an error when it has no usable response.
WITH u AS (SELECT *, coalesce(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS usable FROM feed_pages),
best AS (SELECT * FROM u WHERE usable
         QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1),
runs AS (SELECT run_id, max(run_day) AS run_day FROM feed_pages GROUP BY run_id),
p1 AS (SELECT run_id, coalesce(TRY_CAST(json_extract_string(body, '$.count') AS BIGINT), 0) AS total FROM best WHERE page_no = 1),
plan AS (SELECT runs.run_id, runs.run_day,
                CASE WHEN p1.total IS NULL THEN 1 ELSE greatest(1, CAST(ceil(p1.total / 50) AS BIGINT)) END AS n
         FROM runs LEFT JOIN p1 ON runs.run_id = p1.run_id),
pages AS (SELECT run_id, run_day, unnest(range(1, n + 1)) AS page_no FROM plan),
err AS (SELECT run_id, page_no, error FROM feed_pages WHERE error IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, error DESC) = 1)
SELECT pages.run_id, pages.run_day, CAST(pages.page_no AS INTEGER) AS page_no,
       CASE WHEN best.run_id IS NOT NULL THEN CAST(coalesce(json_array_length(best.body, '$.results'), 0) AS INTEGER) END
         AS posting_count,
       CASE WHEN best.run_id IS NULL THEN coalesce(err.error, 'no usable response') END AS error
FROM pages LEFT JOIN best ON pages.run_id = best.run_id AND pages.page_no = best.page_no
LEFT JOIN err ON pages.run_id = err.run_id AND pages.page_no = err.page_no
