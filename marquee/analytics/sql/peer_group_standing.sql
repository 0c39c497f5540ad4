WITH today AS (SELECT * FROM exact_comparisons WHERE fetch_date = DATE '2025-07-22')
SELECT film_date, cinema_code, count(c.bo) AS competitors, o.bo AS own_bo,
       (o.bo + coalesce(sum(c.bo), 0))::DECIMAL(28, 2) AS group_bo,
       o.bo::DOUBLE / nullif(group_bo, 0) AS bo_share,
       (1 + count(*) FILTER (c.bo > o.bo))::INT AS bo_rank,
       first(c.compete_cinema_code ORDER BY c.bo DESC, c.compete_cinema_code) AS top_competitor,
       CASE WHEN o.bo > 0 AND o.people > 0 AND sum(c.bo) > 0 AND sum(c.people) > 0
            THEN (o.bo::DOUBLE / o.people) / (sum(c.bo)::DOUBLE / sum(c.people)) END AS price_index
FROM (SELECT * FROM today WHERE compete_cinema_code = '') o
LEFT JOIN (SELECT * FROM today WHERE compete_cinema_code <> '') c USING (film_date, cinema_code)
GROUP BY film_date, cinema_code, o.bo, o.people
