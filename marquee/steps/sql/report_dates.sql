SELECT fetch_date, film_date, count(*) FILTER (counted) AS screenings
FROM calendar_slots LEFT JOIN load_screenings USING (fetch_date, film_date)
WHERE fetch_date = DATE '2025-07-22'
GROUP BY ALL
