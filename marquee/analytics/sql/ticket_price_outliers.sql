WITH priced AS (
    SELECT fetch_date, screening_id, vista_cinema_name, film_name, show_time, people,
           (bo::DECIMAL(24, 2) * 100)::BIGINT // people AS price_fen
    FROM load_screening_states
    WHERE days_ahead = -1 AND status = '开启' AND bo > 0 AND people > 0
)
SELECT *
FROM priced
JOIN (SELECT vista_cinema_name, list(price_fen ORDER BY price_fen)[(count(*) + 1) // 2] AS median_fen
      FROM priced GROUP BY vista_cinema_name) USING (vista_cinema_name)
WHERE price_fen > 3 * median_fen OR 3 * price_fen < median_fen
