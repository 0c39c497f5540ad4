WITH days AS (SELECT * FROM agg_cinema_film WHERE fetch_date = film_date + 1)
SELECT vista_cinema_name, film_name, d.film_date, d.bo,
       (sum(e.bo) FILTER (d.film_date - e.film_date < 7))::DECIMAL(28, 2) AS week_bo,
       count(*) FILTER (d.film_date - e.film_date < 7) AS week_days,
       sum(e.bo)::DECIMAL(28, 2) AS total_bo,
       d.bo::DOUBLE / nullif(sum(e.bo) FILTER (d.film_date - e.film_date = 7), 0) AS hold
FROM days d JOIN days e USING (vista_cinema_name, film_name)
WHERE e.film_date <= d.film_date
GROUP BY vista_cinema_name, film_name, d.film_date, d.bo
