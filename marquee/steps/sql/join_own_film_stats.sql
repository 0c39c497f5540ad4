SELECT fetch_date, film_date, cinema_code, cinema_name, vista_cinema_name,
       film_name, session, bo, people, seats
FROM cross_report_dates
LEFT JOIN (SELECT * FROM agg_cinema_film WHERE film_name = '雾港纸鸢')
    USING (fetch_date, film_date, vista_cinema_name)
WHERE compete_cinema_code = ''
