WITH marked AS (
    SELECT *, (film_date, cinema_code, compete_cinema_code) AS row_key,
           count(DISTINCT h) OVER (PARTITION BY fetch_date, film_name, row_key) AS variants,
           bool_or(compete_cinema_code = '')
               OVER (PARTITION BY fetch_date, film_name, film_date, cinema_code) AS has_owner,
           isfinite(avg_price) AND isfinite(bo) AND people IS NOT NULL
               AND abs(avg_price - if(people = 0, 0, bo / people)) <= 0.006 AS price_fits,
           isfinite(session_percent) AND session IS NOT NULL
               AND abs(session_percent - if(cinema_session = 0, 0, 100 * session / cinema_session))
                   <= 0.006 AS share_fits
    FROM report_history h
)
SELECT fetch_date, film_name, count(*) AS row_count,
       count(*) - count(DISTINCT row_key) AS surplus_rows,
       count(DISTINCT row_key) FILTER (variants > 1) AS conflicting_keys,
       count(*) FILTER (NOT has_owner) AS orphan_rows,
       count(*) FILTER (price_fits IS NOT TRUE) AS bad_price_rows,
       count(*) FILTER (share_fits IS NOT TRUE) AS bad_share_rows
FROM marked
GROUP BY fetch_date, film_name
