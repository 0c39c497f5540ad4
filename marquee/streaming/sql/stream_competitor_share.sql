SELECT *, if(cinema_session = 0, 0, round_even(session / cinema_session * 10000, 0) / 10000 * 100)
              AS session_percent
FROM (SELECT f.row_id AS film_row_id, t.row_id AS total_row_id, compete_cinema_code, film_name,
             film_date, fetch_date, greatest(f.received_at, t.received_at) AS ready_at,
             coalesce(f.session, 0) AS session, coalesce(t.session, 0) AS cinema_session
      FROM parsed_film_feed f
      JOIN parsed_total_feed t USING (compete_cinema_code, film_date, fetch_date)
      WHERE f.fault IS NULL AND t.fault IS NULL
        AND abs(epoch_us(f.received_at) - epoch_us(t.received_at)) <= 86_400_000_000)
