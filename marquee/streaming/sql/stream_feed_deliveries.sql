WITH arrivals AS (
    SELECT compete_cinema_code, received_at, day,
           received_at > lag(received_at) OVER (PARTITION BY compete_cinema_code ORDER BY received_at)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM competitor_film_feed LEFT JOIN sheet_dates ON cell = fetch_date
    WHERE compete_cinema_code <> ''
)
SELECT compete_cinema_code, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS row_count, count(*) FILTER (day IS NULL) AS undated_rows,
       count(*) FILTER (received_at > day + INTERVAL 10 HOUR) AS late_rows
FROM (SELECT *, count(*) FILTER (after_pause)
                    OVER (PARTITION BY compete_cinema_code ORDER BY received_at) AS delivery
      FROM arrivals)
GROUP BY compete_cinema_code, delivery
