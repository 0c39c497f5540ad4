SELECT fetch_date, film_date, vista_cinema_name, film_name, count(*) AS session,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, coalesce(sum(people), 0)::BIGINT AS people,
       coalesce(sum(seats), 0)::BIGINT AS seats
FROM load_screenings
WHERE counted AND film_name IS NOT NULL
GROUP BY ALL
