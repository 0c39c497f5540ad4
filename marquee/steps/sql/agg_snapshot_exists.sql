SELECT count(*) AS stored_rows, count(*) FILTER (fetch_date = DATE '2025-07-22') AS run_date_rows,
       count(*) FILTER (fetch_date = DATE '2025-07-22' AND film_name = '雾港纸鸢') AS snapshot_rows,
       snapshot_rows > 0 AS snapshot_exists
FROM report_history
