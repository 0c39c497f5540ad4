SELECT file_name, outcome, count(*) AS row_count, coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo,
       coalesce(sum(people), 0)::BIGINT AS people
FROM (SELECT file_name, bo, people,
             CASE WHEN e.fetch_date IS NULL THEN 'stray_file'
                  WHEN parsed_time IS NULL THEN 'bad_time'
                  WHEN coalesce(vista_cinema_name, '') = '' THEN 'no_cinema'
                  WHEN status IS DISTINCT FROM '开启' THEN 'not_open'
                  WHEN is_latest IS DISTINCT FROM '是' THEN 'not_latest'
                  WHEN s.film_date IS NULL THEN 'other_day'
                  WHEN NOT EXISTS (SELECT 1 FROM filter_active_cinemas c
                                   WHERE c.vista_cinema_name = e.vista_cinema_name)
                  THEN 'no_active_cinema'
                  WHEN clean_title IS DISTINCT FROM '雾港纸鸢' THEN 'other_film'
                  ELSE 'reported' END AS outcome
      FROM parsed_exports e LEFT JOIN calendar_slots s USING (fetch_date, film_date))
GROUP BY file_name, outcome
