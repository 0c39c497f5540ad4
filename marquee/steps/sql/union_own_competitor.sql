SELECT *, '' AS compete_cinema_code, '' AS compete_cinema_name FROM project_conform
UNION ALL BY NAME
SELECT f.* EXCLUDE (film_name), cinema_session, avg_session
FROM join_competitor_film_stats f
JOIN join_competitor_totals USING (fetch_date, film_date, cinema_code, compete_cinema_code)
JOIN join_competitor_baseline USING (cinema_code, compete_cinema_code)
