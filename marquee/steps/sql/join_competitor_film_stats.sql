SELECT g.* EXCLUDE (vista_cinema_name, avg_session), film_name, bo, people, session, occupancy
FROM cross_report_dates g
LEFT JOIN (SELECT * FROM ingest_competitor_films WHERE film_name = '雾港纸鸢')
    USING (compete_cinema_code, fetch_date, film_date)
WHERE compete_cinema_code <> ''
