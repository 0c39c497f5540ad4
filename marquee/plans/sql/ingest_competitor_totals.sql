SELECT compete_cinema_code, compete_cinema_name, session, film_date, fetch_date, row_id
FROM parsed_total_feed
WHERE fault IS NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY compete_cinema_code, film_date, fetch_date)
