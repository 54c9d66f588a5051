-- The stored layer read back: every silver row, unchanged.
SELECT * FROM silver_postings
