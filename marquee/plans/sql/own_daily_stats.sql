SELECT * FROM daily_film_stats JOIN calendar_slots USING (fetch_date, film_date)
WHERE fetch_date = DATE '2025-07-22'
