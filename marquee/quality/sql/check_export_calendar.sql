WITH run_dates AS (
    SELECT fetch_date FROM date_rules WHERE fetch_date IS NOT NULL
    UNION SELECT fetch_date FROM load_screenings
    UNION SELECT fetch_date FROM report_history
), counts AS (
    SELECT fetch_date,
           (SELECT count(*) FROM calendar_slots WHERE fetch_date = r.fetch_date) AS report_dates,
           (SELECT count(*) FROM load_screenings WHERE fetch_date = r.fetch_date) AS export_rows,
           (SELECT count(DISTINCT vista_cinema_name) FROM load_screenings
            WHERE fetch_date = r.fetch_date) AS cinemas,
           (SELECT count(DISTINCT film_date)
            FROM load_screenings JOIN calendar_slots USING (fetch_date, film_date)
            WHERE counted AND fetch_date = r.fetch_date) AS covered_dates,
           (SELECT count(*) FROM report_history WHERE fetch_date = r.fetch_date) AS stored_rows,
           (SELECT count(DISTINCT film_name) FROM report_history
            WHERE fetch_date = r.fetch_date) AS stored_films
    FROM run_dates r
)
SELECT *, CASE WHEN report_dates = 0 THEN 'no_rule' WHEN export_rows = 0 THEN 'no_export'
               WHEN covered_dates < report_dates THEN 'incomplete' ELSE 'ready' END AS state
FROM counts
