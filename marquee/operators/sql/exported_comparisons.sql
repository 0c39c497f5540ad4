-- The comparisons of the run dates that have an export.
SELECT * FROM exact_comparisons WHERE fetch_date IN (SELECT fetch_date FROM load_screenings)
