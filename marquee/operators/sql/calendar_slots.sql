SELECT DISTINCT fetch_date, film_date
FROM date_rules
WHERE fetch_date IS NOT NULL AND film_date IS NOT NULL
