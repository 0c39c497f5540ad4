SELECT compete_cinema_code, film_name, film_date, fetch_date, row_id,
       bo, session, people, avg_price, occupancy,
       count(*) OVER so_far AS deliveries,
       (bo, session, people, avg_price, occupancy) IS DISTINCT FROM
           first_value((bo, session, people, avg_price, occupancy)) OVER so_far AS corrected
FROM parsed_film_feed
WHERE fault IS NULL
WINDOW so_far AS (PARTITION BY compete_cinema_code, film_name, film_date, fetch_date ORDER BY row_id)
QUALIFY lead(row_id) OVER so_far IS NULL
