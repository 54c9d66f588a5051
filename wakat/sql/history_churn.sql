-- Per day: history versions opened, closed by a change (a successor opens at their end) and closed as deletes.
WITH v AS (SELECT job_id, valid_from, valid_to, lead(valid_from) OVER (PARTITION BY job_id ORDER BY valid_from) AS nxt
           FROM posting_history),
e AS (SELECT CAST(valid_from AS DATE) AS day, 1 AS o, 0 AS c, 0 AS d FROM v
      UNION ALL
      SELECT CAST(valid_to AS DATE), 0, CASE WHEN coalesce(nxt = valid_to, false) THEN 1 ELSE 0 END,
             CASE WHEN coalesce(nxt = valid_to, false) THEN 0 ELSE 1 END FROM v WHERE valid_to IS NOT NULL)
SELECT day, CAST(sum(o) AS BIGINT) AS n_opened, CAST(sum(c) AS BIGINT) AS n_changed, CAST(sum(d) AS BIGINT) AS n_deleted
FROM e GROUP BY day
