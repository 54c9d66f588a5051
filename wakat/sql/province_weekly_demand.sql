-- Postings per province per Monday-starting creation week, with the previous week's count and the change.
WITH w AS (SELECT voivodeship, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS n
           FROM silver_postings WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT a.voivodeship, a.week, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS change
FROM w a LEFT JOIN w b ON a.voivodeship IS NOT DISTINCT FROM b.voivodeship AND b.week = a.week - 7
