WITH slots AS (
    SELECT compete_cinema_code, fetch_date, film_date, count(*) AS owners
    FROM cross_report_dates
    WHERE compete_cinema_code <> '' AND fetch_date <= DATE '2025-07-28'
    GROUP BY ALL
), runs AS (
    SELECT compete_cinema_code, fetch_date, count(DISTINCT s.film_date) AS expected,
           count(DISTINCT t.film_date) AS with_totals, count(DISTINCT f.film_date) AS with_films,
           with_totals + with_films = 0 AS silent
    FROM slots s
    LEFT JOIN ingest_competitor_totals t USING (compete_cinema_code, fetch_date, film_date)
    LEFT JOIN ingest_competitor_films f USING (compete_cinema_code, fetch_date, film_date)
    GROUP BY compete_cinema_code, fetch_date
), stretches AS (
    SELECT *, count(*) FILTER (silent) OVER (PARTITION BY compete_cinema_code, heard) AS silence
    FROM (SELECT *, max(fetch_date) FILTER (NOT silent)
                        OVER (PARTITION BY compete_cinema_code ORDER BY fetch_date) AS heard
          FROM runs)
)
SELECT compete_cinema_code, owners, coalesce(sum(expected), 0)::BIGINT AS expected,
       coalesce(sum(with_totals), 0)::BIGINT AS with_totals,
       coalesce(sum(with_films), 0)::BIGINT AS with_films, count(*) FILTER (silent) AS silent_runs,
       coalesce(max(silence), 0) AS longest_silence, max(heard) AS last_heard
FROM (SELECT compete_cinema_code, count(*) AS owners FROM semi_active_owner GROUP BY ALL)
LEFT JOIN stretches USING (compete_cinema_code)
GROUP BY compete_cinema_code, owners
