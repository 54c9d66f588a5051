-- Staging rows loaded strictly after silver's newest load.
SELECT * FROM stg_postings
WHERE (SELECT max(loaded_at) FROM silver_postings) IS NULL OR loaded_at > (SELECT max(loaded_at) FROM silver_postings)
