-- Per run: reported hits, pages planned, planned pages obtained and missing, postings fetched, requests, failures.
WITH u AS (SELECT *, coalesce(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS usable FROM feed_pages),
best AS (SELECT * FROM u WHERE usable
         QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1),
req AS (SELECT run_id, max(run_day) AS run_day, count(*) AS n_requests, count(*) FILTER (WHERE NOT usable) AS n_failed
        FROM u GROUP BY run_id),
p1 AS (SELECT run_id, TRY_CAST(json_extract_string(body, '$.count') AS BIGINT) AS reported FROM best WHERE page_no = 1),
base AS (SELECT req.*, p1.reported,
                CASE WHEN p1.reported IS NOT NULL THEN CAST(greatest(1, ceil(p1.reported / 50)) AS INTEGER) END AS planned
         FROM req LEFT JOIN p1 ON req.run_id = p1.run_id),
got AS (SELECT best.run_id, count(*) AS usable_pages, sum(coalesce(json_array_length(best.body, '$.results'), 0)) AS fetched
        FROM best JOIN base ON best.run_id = base.run_id WHERE best.page_no <= base.planned GROUP BY best.run_id)
SELECT base.run_id, base.run_day, base.reported, base.planned, CAST(coalesce(got.usable_pages, 0) AS INTEGER) AS usable_pages,
       CAST(base.planned - coalesce(got.usable_pages, 0) AS INTEGER) AS missing_pages,
       CAST(coalesce(got.fetched, 0) AS BIGINT) AS fetched, base.n_requests, base.n_failed
FROM base LEFT JOIN got ON base.run_id = got.run_id
