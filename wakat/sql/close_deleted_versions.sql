-- Open versions of postings absent from silver, closed at 2026-05-25 07:15.
SELECT job_id, scd_id, valid_from, TIMESTAMP '2026-05-25 07:15:00' AS valid_to
FROM posting_history h
WHERE valid_to IS NULL AND NOT EXISTS (SELECT 1 FROM silver_postings s WHERE s.job_id = h.job_id)
