SELECT 'film' AS sheet, * FROM ingest_competitor_films
UNION ALL BY NAME
SELECT 'total' AS sheet, '' AS film_name, * FROM ingest_competitor_totals
