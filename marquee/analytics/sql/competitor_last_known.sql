SELECT q.*, f.fetch_date AS source_fetch_date, (q.fetch_date - f.fetch_date)::INT AS age_days,
       bo, people, session
FROM (SELECT DISTINCT fetch_date, film_date, compete_cinema_code
      FROM cross_report_dates WHERE compete_cinema_code <> '') q
LEFT JOIN ingest_competitor_films f
       ON f.film_name = '雾港纸鸢' AND f.compete_cinema_code = q.compete_cinema_code
      AND f.film_date = q.film_date AND f.fetch_date <= q.fetch_date
QUALIFY row_number() OVER (PARTITION BY q.fetch_date, q.film_date, q.compete_cinema_code
                           ORDER BY f.fetch_date DESC) = 1
