-- Every totals feed row converted, with the first fault that keeps it from being stored.
SELECT f.row_id, f.received_at, f.compete_cinema_code, f.compete_cinema_name,
       regexp_full_match(f.session, '-?\d{1,9}(\.0{1,6})?') AS is_count,
       CASE WHEN is_count THEN f.session::DECIMAL(24, 6)::BIGINT END AS session,
       sold.day AS film_date, seen.day AS fetch_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM competitor_links l
                             WHERE l.compete_cinema_code = nullif(f.compete_cinema_code, ''))
            THEN 'untracked'
            WHEN sold.day IS NULL OR seen.day IS NULL THEN 'bad_date'
            WHEN f.session <> '' AND NOT is_count THEN 'bad_number'
       END AS fault
FROM competitor_total_feed f
LEFT JOIN sheet_dates sold ON sold.cell = f.film_date
LEFT JOIN sheet_dates seen ON seen.cell = f.fetch_date
