SELECT fetch_date, film_date, cinema_code, cinema_name, avg_session,
       bo, people, session, cinema_session,
       coalesce(round_even(people / nullif(seats, 0) * 10000, 0) / 10000 * 100, 0) AS occupancy
FROM cross_report_dates LEFT JOIN daily_film_stats USING (fetch_date, film_date, vista_cinema_name)
WHERE compete_cinema_code = ''
