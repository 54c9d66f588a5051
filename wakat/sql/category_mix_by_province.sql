-- Category mix within each province.
WITH g AS (SELECT voivodeship, category_label, count(*) AS n FROM silver_postings GROUP BY ALL)
SELECT voivodeship, category_label, n, n / sum(n) OVER (PARTITION BY voivodeship) AS share_in_province,
       CAST(row_number() OVER (PARTITION BY voivodeship ORDER BY n DESC, category_label ASC NULLS LAST) AS INTEGER)
         AS rank_in_province
FROM g
