SELECT * FROM report_history
ORDER BY fetch_date, film_name, film_date, cinema_code, compete_cinema_code
