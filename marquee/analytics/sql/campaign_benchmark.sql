WITH past AS (
    SELECT cinema_code, (film_date - fetch_date)::INT AS days_ahead, max(people) AS sold
    FROM report_history
    WHERE compete_cinema_code = '' AND film_name <> '雾港纸鸢' AND fetch_date < DATE '2025-07-22'
      AND session > 0 AND people IS NOT NULL
    GROUP BY cinema_code, film_name, fetch_date, film_date
)
SELECT film_date, cinema_code, days_ahead, people, count(sold) AS past_rows,
       count(*) FILTER (sold < people) AS beaten, median(sold)::DOUBLE AS past_median,
       people / nullif(past_median, 0) AS pace
FROM (SELECT *, (film_date - fetch_date)::INT AS days_ahead
      FROM presale_comparison WHERE compete_cinema_code = '')
LEFT JOIN past USING (cinema_code, days_ahead)
GROUP BY film_date, cinema_code, days_ahead, people
