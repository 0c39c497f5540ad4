SELECT fetch_date, film_date, screening_id, vista_cinema_name, clean_title AS film_name,
       parsed_time AS show_time, nullif(status, '') AS status, nullif(is_latest, '') AS is_latest,
       coalesce(status = '开启' AND is_latest = '是', false) AS counted, bo, people, seats
FROM parsed_exports
WHERE fetch_date IS NOT NULL AND parsed_time IS NOT NULL AND vista_cinema_name <> ''
