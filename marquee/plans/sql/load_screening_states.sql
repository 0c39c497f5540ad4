SELECT fetch_date, screening_id, film_date, (film_date - fetch_date)::INT AS days_ahead,
       vista_cinema_name, film_name, show_time, status, bo, people, seats, copies
FROM (SELECT *, count(*) AS copies
      FROM load_screenings
      WHERE screening_id IS NOT NULL AND is_latest = '是'
      GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY fetch_date, screening_id) = 1
