-- Counted screenings as the export of the morning after lists them.
SELECT * FROM load_screenings WHERE counted AND fetch_date = film_date + 1
