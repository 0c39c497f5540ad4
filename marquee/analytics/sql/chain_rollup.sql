WITH sums AS (
    SELECT CASE grouping(film_name, film_date)
                WHEN 0 THEN 'film_day' WHEN 1 THEN 'film' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
           film_name, film_date, count(*) AS session, count(DISTINCT vista_cinema_name) AS cinemas,
           coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, coalesce(sum(people), 0)::BIGINT AS people,
           coalesce(sum(seats), 0)::BIGINT AS seats
    FROM played_screenings
    GROUP BY CUBE (film_name, film_date)
)
SELECT *, bo::DOUBLE / nullif(people, 0) AS avg_price, people / nullif(seats, 0) AS seat_fill
FROM sums
WHERE session > 0
