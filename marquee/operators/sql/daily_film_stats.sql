-- The film's figures and the all-film count, per export, business day and cinema.
SELECT fetch_date, film_date, vista_cinema_name, '雾港纸鸢' AS film_name,
       coalesce(sum(bo) FILTER (s.film_name = '雾港纸鸢'), 0)::DECIMAL(28, 2) AS bo,
       coalesce(sum(people) FILTER (s.film_name = '雾港纸鸢'), 0)::BIGINT AS people,
       coalesce(sum(seats) FILTER (s.film_name = '雾港纸鸢'), 0)::BIGINT AS seats,
       count(*) FILTER (s.film_name = '雾港纸鸢') AS session,
       count(*) AS cinema_session
FROM load_screenings s
WHERE counted
GROUP BY fetch_date, film_date, vista_cinema_name
