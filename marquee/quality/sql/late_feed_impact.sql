WITH early_films AS (
    SELECT * FROM parsed_film_feed
    WHERE fault IS NULL AND received_at <= fetch_date + INTERVAL 10 HOUR AND film_name = '雾港纸鸢'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY compete_cinema_code, film_date, fetch_date)
), early_totals AS (
    SELECT * FROM parsed_total_feed
    WHERE fault IS NULL AND received_at <= fetch_date + INTERVAL 10 HOUR
    QUALIFY row_id = min(row_id) OVER (PARTITION BY compete_cinema_code, film_date, fetch_date)
)
SELECT fetch_date, film_date, cinema_code, compete_cinema_code,
       coalesce(f.bo, 0)::DECIMAL(18, 2) AS early_bo, c.bo::DECIMAL(18, 2) AS full_bo,
       coalesce(f.people, 0) AS early_people, c.people AS full_people,
       coalesce(f.session, 0) AS early_session, c.session AS full_session,
       coalesce(t.session, 0) AS early_cinema_session, c.cinema_session AS full_cinema_session
FROM exported_comparisons c
LEFT JOIN early_films f USING (compete_cinema_code, film_date, fetch_date)
LEFT JOIN early_totals t USING (compete_cinema_code, film_date, fetch_date)
WHERE compete_cinema_code <> ''
  AND (early_bo <> full_bo OR early_people <> full_people OR early_session <> full_session
       OR early_cinema_session <> full_cinema_session)
