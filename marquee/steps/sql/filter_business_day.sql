SELECT s.*
FROM load_screenings s JOIN calendar_slots c USING (fetch_date)
WHERE show_time BETWEEN c.film_date + TIME '06:00:00' AND (c.film_date + 1) + TIME '05:59:59'
