SELECT vista_cinema_name, film_date,
       (row_number() OVER (cinema_day ORDER BY bo DESC, people DESC, film_name))::INT AS place,
       film_name, session, bo, people, bo::DOUBLE / nullif(sum(bo) OVER cinema_day, 0) AS bo_share
FROM agg_cinema_film
WHERE fetch_date = film_date + 1
WINDOW cinema_day AS (PARTITION BY vista_cinema_name, film_date)
QUALIFY place <= 3
