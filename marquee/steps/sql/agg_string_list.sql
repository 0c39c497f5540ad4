SELECT fetch_date, vista_cinema_name, string_agg(film_date, ',' ORDER BY film_date) AS business_days
FROM agg_cinema_total
GROUP BY ALL
