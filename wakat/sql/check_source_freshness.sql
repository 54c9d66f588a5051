-- Age of the raw table's newest load at 2026-06-16 00:00, in whole elapsed seconds.
WITH m AS (SELECT max(ingested_at) AS newest FROM jobs_raw),
a AS (SELECT newest,
             CAST(trunc((epoch_us(TIMESTAMP '2026-06-16 00:00:00') - epoch_us(newest)) / 1000000) AS BIGINT) AS age_seconds
      FROM m)
SELECT newest, age_seconds,
       CASE WHEN newest IS NULL THEN 'error' WHEN age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
FROM a
