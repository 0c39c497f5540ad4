WITH sold AS (
    SELECT fetch_date, cinema_code, compete_cinema_code, sum(people) AS people
    FROM exported_comparisons
    GROUP BY ALL
), deficits AS (
    SELECT fetch_date, cinema_code, c.compete_cinema_code, c.people - o.people AS deficit,
           count(*) FILTER (c.people <= o.people)
               OVER (PARTITION BY cinema_code, c.compete_cinema_code ORDER BY fetch_date) AS breaks
    FROM sold c JOIN sold o USING (fetch_date, cinema_code)
    WHERE c.compete_cinema_code <> '' AND o.compete_cinema_code = ''
)
SELECT cinema_code, compete_cinema_code, min(fetch_date) AS first_date,
       max(fetch_date) AS last_date, count(*) AS runs, max(deficit)::BIGINT AS worst_deficit,
       last_date = (SELECT max(fetch_date) FROM sold) AS ongoing
FROM deficits
WHERE deficit > 0
GROUP BY cinema_code, compete_cinema_code, breaks
HAVING runs >= 3
