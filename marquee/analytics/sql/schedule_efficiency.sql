WITH films AS (
    SELECT fetch_date, film_date, film_name, count(*) AS session,
           coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, coalesce(sum(seats), 0) AS seats
    FROM load_screenings JOIN calendar_slots USING (fetch_date, film_date)
    WHERE counted AND vista_cinema_name IN (SELECT vista_cinema_name FROM filter_active_cinemas)
    GROUP BY ALL
)
SELECT * EXCLUDE (seats), session / sum(session) OVER slot AS session_share,
       seats / nullif(sum(seats) OVER slot, 0) AS seat_share,
       bo::DOUBLE / nullif(sum(bo) OVER slot, 0) AS bo_share, bo_share / session_share AS yield_index
FROM films
WINDOW slot AS (PARTITION BY fetch_date, film_date)
QUALIFY film_name IS NOT NULL
