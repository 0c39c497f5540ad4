WITH attempts(attempt, fetch_date) AS (
    VALUES (1, DATE '2025-07-21'), (2, DATE '2025-07-22'), (3, DATE '2025-07-22')
), offers AS (
    SELECT attempt, a.fetch_date, count(c.film_date) AS offered_rows,
           coalesce(sum(people), 0) AS people,
           (SELECT count(*) FROM report_history h
            WHERE h.fetch_date = a.fetch_date AND h.film_name = '雾港纸鸢') AS old_rows,
           attempt = min(attempt) OVER (PARTITION BY a.fetch_date) AS is_first
    FROM attempts a LEFT JOIN exact_comparisons c USING (fetch_date)
    GROUP BY attempt, a.fetch_date
)
SELECT attempt, fetch_date, offered_rows,
       if(old_rows = 0 AND NOT is_first, offered_rows, old_rows) AS found_rows,
       written * offered_rows AS written_rows,
       ((SELECT count(*) FROM report_history)
        + sum(written * offered_rows) OVER (ORDER BY attempt))::BIGINT AS store_rows,
       ((SELECT coalesce(sum(people), 0) FROM report_history)
        + sum(written * people) OVER (ORDER BY attempt))::BIGINT AS store_people
FROM (SELECT *, (old_rows = 0 AND is_first)::INT AS written FROM offers)
