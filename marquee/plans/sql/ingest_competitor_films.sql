SELECT * EXCLUDE (received_at, fault)
FROM parsed_film_feed
WHERE fault IS NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY compete_cinema_code, film_name, film_date, fetch_date)
