-- Every text in a date cell of the feeds, with the date that it means.
SELECT cell,
       CASE WHEN regexp_matches(cell, '^\d{4}-\d\d?-\d\d?( |$)')
            THEN try_strptime(split_part(cell, ' ', 1), '%Y-%m-%d')::DATE
            WHEN regexp_matches(cell, '^\d{4}/\d\d?/\d\d?( |$)')
            THEN try_strptime(split_part(cell, ' ', 1), '%Y/%m/%d')::DATE
            WHEN regexp_full_match(cell, '\d{8}') THEN try_strptime(cell, '%Y%m%d')::DATE
            WHEN regexp_full_match(cell, '\d{5}(\.\d+)?') THEN DATE '1899-12-30' + cell[:5]::INT
       END AS day
FROM (SELECT unnest([film_date, fetch_date]) FROM competitor_film_feed
      UNION SELECT unnest([film_date, fetch_date]) FROM competitor_total_feed) t(cell)
