-- Every exported row beside its run date, start, business day and clean title, where it has them.
SELECT e.*, clean_title,
       try_strptime(regexp_extract(file_name, '^SessionRevenue_(\d{8})\.csv$', 1), '%Y%m%d')::DATE
           AS fetch_date,
       CASE WHEN regexp_full_match(show_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(show_time, '%Y-%m-%d %H:%M:%S') END AS parsed_time,
       (parsed_time - INTERVAL 6 HOUR)::DATE AS film_date
FROM screening_exports e LEFT JOIN clean_titles ON raw_title = film_name
