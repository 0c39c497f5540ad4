SELECT fetch_date, film_date, cinema_code, cinema_name, vista_cinema_name, cinema_session
FROM cross_report_dates LEFT JOIN agg_cinema_total USING (fetch_date, film_date, vista_cinema_name)
WHERE compete_cinema_code = ''
