-- Links not starting with the feed's own https host.
SELECT job_id, job_url FROM silver_postings
WHERE job_url IS NOT NULL AND NOT regexp_matches(job_url, '^https://www\.praca\.example/')
