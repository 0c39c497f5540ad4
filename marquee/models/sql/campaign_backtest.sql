WITH finals AS (
    SELECT film_name, film_date, cinema_code, people AS final_people
    FROM campaign_finals
    QUALIFY statement_id = max(statement_id) OVER (PARTITION BY film_name, film_date, cinema_code)
), cases AS (
    SELECT film_name, fetch_date, film_date, cinema_code, (film_date - fetch_date)::INT AS days_ahead,
           final_people, max(people) AS sold
    FROM report_history JOIN finals USING (film_name, film_date, cinema_code)
    WHERE compete_cinema_code = '' AND session > 0 AND people IS NOT NULL AND final_people IS NOT NULL
    GROUP BY ALL
), growths AS (
    SELECT s.film_name, s.fetch_date, s.film_date, count(p.sold) AS precedents,
           sum(p.final_people) / nullif(sum(p.sold), 0) AS growth
    FROM (SELECT DISTINCT film_name, fetch_date, film_date, days_ahead FROM cases) s
    LEFT JOIN cases p
        ON p.days_ahead = s.days_ahead AND p.film_name != s.film_name AND p.film_date < s.fetch_date
    GROUP BY ALL
)
SELECT film_name, fetch_date, film_date, days_ahead, count(*) AS cinemas, sum(sold)::BIGINT AS sold,
       sum(final_people)::BIGINT AS final_people, precedents, growth,
       avg(abs(sold * growth - final_people)) AS projected_error,
       avg(abs(sold - final_people)) AS naive_error
FROM cases JOIN growths USING (film_name, fetch_date, film_date)
GROUP BY ALL
