WITH own AS (
    SELECT cinema_code, count(*) AS screenings
    FROM played_screenings JOIN accepted_cinemas USING (vista_cinema_name)
    GROUP BY cinema_code, film_date
), observed AS (
    SELECT cinema_code, avg(screenings) AS mean, count(*) AS days
    FROM (SELECT * FROM own
          UNION ALL
          SELECT compete_cinema_code, session FROM ingest_competitor_totals
          WHERE fetch_date = film_date AND session > 0
            AND compete_cinema_code NOT IN (SELECT cinema_code FROM own))
    GROUP BY cinema_code
)
SELECT cinema_code, coalesce(mean, b.avg_session) AS avg_session, b.avg_session AS old_avg_session,
       coalesce(days, 0) AS observed_days,
       CASE WHEN b.cinema_code IS NULL THEN 'inserted' WHEN days IS NULL THEN 'kept'
            ELSE 'updated' END AS change_kind
FROM observed FULL JOIN accepted_baselines b USING (cinema_code)
