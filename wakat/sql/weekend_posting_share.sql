-- Share of postings created on Saturday or Sunday, per month (calendar days from 2025-01-01, 10,000 days).
WITH d AS (SELECT CAST(created_at AS DATE) AS day FROM silver_postings
           WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-01' + 9999)
SELECT CAST(year(day) AS INTEGER) AS date_year, CAST(month(day) AS INTEGER) AS date_month, count(*) AS n_total,
       count(*) FILTER (WHERE dayofweek(day) IN (0, 6)) AS n_weekend,
       count(*) FILTER (WHERE dayofweek(day) IN (0, 6)) / count(*) AS weekend_share
FROM d GROUP BY ALL
