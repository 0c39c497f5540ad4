SELECT fetch_date, film_date, vista_cinema_name, count(*) AS cinema_session
FROM load_screenings
WHERE counted
GROUP BY ALL
