WITH was AS (
    SELECT film_date, cinema_code, compete_cinema_code,
           count(*) AS row_count, sum(people)::BIGINT AS old_people
    FROM report_history
    WHERE fetch_date = DATE '2025-07-21' AND film_name = '雾港纸鸢'
    GROUP BY ALL
)
SELECT film_date, cinema_code, compete_cinema_code,
       CASE WHEN row_count IS NULL THEN 'added' WHEN fetch_date IS NULL THEN 'removed'
            ELSE 'replaced' END AS change_kind,
       coalesce(row_count, 0) AS old_rows, old_people,
       bo::DOUBLE AS new_bo, people AS new_people, session AS new_session
FROM was
FULL JOIN (SELECT * FROM exact_comparisons WHERE fetch_date = DATE '2025-07-21')
    USING (film_date, cinema_code, compete_cinema_code)
