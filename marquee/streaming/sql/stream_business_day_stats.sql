SELECT *, film_date + INTERVAL 6 HOUR AS day_start FROM agg_cinema_film
