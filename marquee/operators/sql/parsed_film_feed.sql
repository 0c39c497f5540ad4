-- Every film feed row converted, with the first fault that keeps it from being stored.
WITH numbers AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '-?\d{1,9}(\.\d{1,6})?') THEN cell::DECIMAL(24, 6) END
            FOR cell IN [bo, session, people,
                         if(avg_price = '-', '0', avg_price), if(occupancy = '-', '0', occupancy)]] AS n
    FROM competitor_film_feed
)
SELECT f.row_id, f.received_at, f.compete_cinema_code, f.compete_cinema_name,
       clean_title AS film_name,
       (n[1] * 10000)::DECIMAL(18, 2) AS bo,
       CASE WHEN n[2] % 1 = 0 THEN n[2]::BIGINT END AS session,
       CASE WHEN n[3] % 1 = 0 THEN n[3]::BIGINT END AS people,
       n[4]::DOUBLE AS avg_price, (n[5] * 100)::DOUBLE AS occupancy,
       sold.day AS film_date, seen.day AS fetch_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM competitor_links l
                             WHERE l.compete_cinema_code = nullif(f.compete_cinema_code, ''))
            THEN 'untracked'
            WHEN sold.day IS NULL OR seen.day IS NULL THEN 'bad_date'
            WHEN clean_title IS NULL THEN 'no_title'
            WHEN f.bo <> '' AND n[1] IS NULL
              OR f.session <> '' AND n[2] % 1 IS DISTINCT FROM 0
              OR f.people <> '' AND n[3] % 1 IS DISTINCT FROM 0
              OR f.avg_price <> '' AND n[4] IS NULL
              OR f.occupancy <> '' AND n[5] IS NULL THEN 'bad_number'
       END AS fault
FROM numbers f
LEFT JOIN clean_titles ON raw_title = f.film_name
LEFT JOIN sheet_dates sold ON sold.cell = f.film_date
LEFT JOIN sheet_dates seen ON seen.cell = f.fetch_date
