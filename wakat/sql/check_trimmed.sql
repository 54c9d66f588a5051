-- Untrimmed company and city values in staging.
SELECT 'company_name' AS column_name, company_name AS value, count(*) AS n FROM stg_postings
WHERE company_name IS NOT NULL AND company_name <> trim(company_name, ' ') GROUP BY 2
UNION ALL
SELECT 'city', city, count(*) FROM stg_postings WHERE city IS NOT NULL AND city <> trim(city, ' ') GROUP BY 2
