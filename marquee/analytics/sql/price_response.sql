WITH centred AS (
    SELECT film_name, vista_cinema_name,
           ln(bo::DOUBLE / people) - avg(ln(bo::DOUBLE / people)) OVER cinema AS x,
           ln(people / seats) - avg(ln(people / seats)) OVER cinema AS y
    FROM played_screenings
    WHERE film_name IS NOT NULL AND bo > 0 AND people > 0 AND seats > 0
    WINDOW cinema AS (PARTITION BY film_name, vista_cinema_name)
)
SELECT film_name, count(*) AS session, count(DISTINCT vista_cinema_name) AS cinemas,
       CASE WHEN sum(x * x) >= 0.000001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY film_name
HAVING count(*) >= 30
