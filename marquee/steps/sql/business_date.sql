SELECT fetch_date, screening_id, show_time, film_date,
       film_date + INTERVAL 6 HOUR AS day_start, film_date + INTERVAL 30 HOUR AS day_end
FROM load_screenings
