SELECT 'film' AS sheet, f.row_id, compete_cinema_code, coalesce(fault, 'repeated_key') AS reason,
       if(fault IS NULL, kept.row_id, NULL) AS kept_row_id
FROM parsed_film_feed f
LEFT JOIN ingest_competitor_films kept USING (compete_cinema_code, film_name, film_date, fetch_date)
WHERE f.row_id IS DISTINCT FROM kept.row_id
UNION ALL
SELECT 'total', f.row_id, compete_cinema_code, coalesce(fault, 'repeated_key'),
       if(fault IS NULL, kept.row_id, NULL)
FROM parsed_total_feed f
LEFT JOIN ingest_competitor_totals kept USING (compete_cinema_code, film_date, fetch_date)
WHERE f.row_id IS DISTINCT FROM kept.row_id
