SELECT screening_id, fetch_date, vista_cinema_name, film_name, show_time, people, seats
FROM load_screenings
WHERE counted AND screening_id IS NOT NULL AND film_date >= fetch_date
  AND seats > 0 AND 2 * people >= seats
QUALIFY row_number() OVER (PARTITION BY screening_id
                           ORDER BY fetch_date, people DESC, seats, show_time, vista_cinema_name,
                                    film_name NULLS LAST) = 1
