SELECT compete_cinema_code, film_date, fetch_date, film_name, bo, people, session, occupancy
FROM ingest_competitor_films JOIN calendar_slots USING (fetch_date, film_date)
WHERE fetch_date = DATE '2025-07-22'
