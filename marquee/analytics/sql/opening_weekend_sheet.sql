WITH sums AS (
    SELECT cinema_code, compete_cinema_code,
           any_value(people) FILTER (film_date = DATE '2025-07-25') AS fri_people,
           any_value(people) FILTER (film_date = DATE '2025-07-26') AS sat_people,
           any_value(people) FILTER (film_date = DATE '2025-07-27') AS sun_people,
           any_value(session_percent) FILTER (film_date = DATE '2025-07-25') AS fri_percent,
           any_value(session_percent) FILTER (film_date = DATE '2025-07-26') AS sat_percent,
           any_value(session_percent) FILTER (film_date = DATE '2025-07-27') AS sun_percent,
           sum(bo)::DECIMAL(28, 2) AS bo, sum(people)::BIGINT AS people,
           sum(session)::BIGINT AS session, sum(cinema_session) AS total
    FROM exact_comparisons
    WHERE fetch_date = DATE '2025-07-22' AND film_date BETWEEN '2025-07-25' AND '2025-07-27'
    GROUP BY cinema_code, compete_cinema_code
)
SELECT * EXCLUDE (total),
       if(people = 0, 0, round_even(bo::DOUBLE / people * 100, 0) / 100) AS avg_price,
       if(total = 0, 0, round_even(session / total * 10000, 0) / 10000 * 100) AS session_percent
FROM sums
