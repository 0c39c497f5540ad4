SELECT g.* EXCLUDE (vista_cinema_name, avg_session), session AS cinema_session
FROM cross_report_dates g
LEFT JOIN ingest_competitor_totals USING (compete_cinema_code, fetch_date, film_date)
WHERE compete_cinema_code <> ''
