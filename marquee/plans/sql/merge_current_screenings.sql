WITH newest AS (
    SELECT screening_id, vista_cinema_name, film_name, film_date, show_time, status, bo, people,
           seats, min(fetch_date) OVER (PARTITION BY screening_id) AS first_seen,
           fetch_date AS last_seen
    FROM load_screening_states
    QUALIFY fetch_date = max(fetch_date) OVER (PARTITION BY screening_id)
)
SELECT *, EXISTS (SELECT 1 FROM (SELECT DISTINCT fetch_date FROM load_screening_states)
                  WHERE fetch_date > n.last_seen AND fetch_date <= n.film_date) AS withdrawn
FROM newest n
