SELECT fetch_date, film_date, cinema_code, compete_cinema_code,
       lag(fetch_date) OVER series AS previous_fetch_date, people,
       (bo - lag(bo, 1, 0) OVER series)::DECIMAL(28, 2) AS bo_gain,
       people - lag(people, 1, 0) OVER series AS people_gain,
       session - lag(session, 1, 0) OVER series AS session_gain
FROM exported_comparisons
WINDOW series AS (PARTITION BY film_date, cinema_code, compete_cinema_code ORDER BY fetch_date)
