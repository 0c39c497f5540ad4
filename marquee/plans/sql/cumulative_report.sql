SELECT rank() OVER (ORDER BY fetch_date, film_name, film_date, cinema_code, compete_cinema_code)
           AS line_no, *
FROM union_history
