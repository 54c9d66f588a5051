-- Hours from creation to delivery per load date.
WITH r AS (SELECT CAST(loaded_at AS DATE) AS load_date,
                  CAST(floor((epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0) AS BIGINT) AS lag
           FROM stg_postings WHERE created_at IS NOT NULL AND loaded_at IS NOT NULL)
SELECT load_date, count(*) AS n_rows, count(*) FILTER (WHERE lag > 72) AS n_late, max(lag) AS max_lag_hours,
       quantile_cont(CAST(lag AS DOUBLE), 0.5) AS median_lag_hours
FROM r GROUP BY load_date
