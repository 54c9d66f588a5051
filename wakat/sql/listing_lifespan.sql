-- Per category of each posting's latest history version: postings, still listed, removed, and days a removed
-- posting was listed (mean exact, median over whole hours).
WITH ranked AS (
  SELECT job_id, valid_to, category_label,
         row_number() OVER (PARTITION BY job_id ORDER BY valid_from DESC) AS rn
  FROM posting_history
), firsts AS (
  SELECT job_id, min(valid_from) AS first_from FROM posting_history GROUP BY job_id
), k AS (
  SELECT r.category_label, r.valid_to AS ended, epoch_us(r.valid_to) - epoch_us(f.first_from) AS us
  FROM ranked r JOIN firsts f USING (job_id)
  WHERE r.rn = 1
)
SELECT category_label, count(*) AS n_postings, count(*) FILTER (WHERE ended IS NULL) AS n_listed,
       count(ended) AS n_removed, avg(us / 86400000000.0) AS mean_days_listed,
       quantile_cont(floor(us / 3600000000.0) / 24.0, 0.5) AS median_days_listed
FROM k GROUP BY category_label
