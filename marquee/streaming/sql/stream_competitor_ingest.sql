SELECT compete_cinema_code, film_name, film_date, fetch_date, count(*) OVER series AS snapshots,
       row_id, bo, session, people, occupancy
FROM ingest_competitor_films
WINDOW series AS (PARTITION BY compete_cinema_code, film_name, film_date)
QUALIFY fetch_date = max(fetch_date) OVER series
