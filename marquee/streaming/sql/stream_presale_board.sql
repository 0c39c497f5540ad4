WITH newest AS (
    SELECT *, counted AND film_name = '雾港纸鸢' AS shows_film
    FROM load_screenings JOIN filter_active_cinemas USING (vista_cinema_name)
    WHERE fetch_date <= film_date + 1
    QUALIFY fetch_date = max(fetch_date) OVER (PARTITION BY cinema_code, film_date)
)
SELECT cinema_code, film_date, fetch_date,
       coalesce(sum(bo) FILTER (shows_film), 0)::DECIMAL(28, 2) AS bo,
       coalesce(sum(people) FILTER (shows_film), 0)::BIGINT AS people,
       count(*) FILTER (shows_film) AS session, count(*) FILTER (counted) AS cinema_session,
       if(cinema_session = 0, 0, round_even(session / cinema_session * 10000, 0) / 10000 * 100)
           AS session_percent
FROM newest
GROUP BY cinema_code, film_date, fetch_date
