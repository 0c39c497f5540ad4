WITH hours AS (
    SELECT vista_cinema_name, isodow(film_date) IN (6, 7) AS weekend,
           hour(show_time)::INT AS start_hour, count(*) AS session,
           count(*) FILTER (p.people >= p.seats) AS sold_out,
           sum(p.people)::BIGINT AS people, sum(p.seats)::BIGINT AS seats
    FROM played_screenings p
    WHERE p.people IS NOT NULL AND p.seats > 0
    GROUP BY ALL
)
SELECT *, people / seats AS seat_fill,
       seat_fill / nullif(sum(people) OVER cinema / sum(seats) OVER cinema, 0) AS demand_index
FROM hours
WINDOW cinema AS (PARTITION BY vista_cinema_name)
