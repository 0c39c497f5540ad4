WITH raw_rows(table_name, cinema_code, compete_cinema_code, content) AS (
    SELECT 'own_cinemas', coalesce(cinema_code, ''), '', t::VARCHAR FROM own_cinemas t
    UNION ALL
    SELECT 'competitor_links', coalesce(cinema_code, ''), coalesce(compete_cinema_code, ''), t::VARCHAR
    FROM competitor_links t
    UNION ALL
    SELECT 'session_baselines', coalesce(cinema_code, ''), '', t::VARCHAR FROM session_baselines t
), keys AS (
    SELECT table_name, cinema_code, compete_cinema_code, count(*) AS row_count,
           CASE WHEN cinema_code = '' OR table_name = 'competitor_links' AND compete_cinema_code = ''
                THEN 'missing_key'
                WHEN count(DISTINCT content) > 1 THEN 'conflict'
                WHEN count(*) > 1 THEN 'repeat' END AS problem
    FROM raw_rows
    GROUP BY table_name, cinema_code, compete_cinema_code
)
SELECT * FROM keys WHERE problem IS NOT NULL
UNION ALL
SELECT keys.* REPLACE ('unknown_owner' AS problem)
FROM keys JOIN accepted_links USING (cinema_code, compete_cinema_code)
WHERE cinema_code NOT IN (SELECT cinema_code FROM accepted_cinemas)
UNION ALL
SELECT keys.* REPLACE ('shared_ticketing_name' AS problem)
FROM keys JOIN filter_active_cinemas USING (cinema_code)
WHERE table_name = 'own_cinemas'
QUALIFY count(vista_cinema_name) OVER (PARTITION BY vista_cinema_name) > 1
