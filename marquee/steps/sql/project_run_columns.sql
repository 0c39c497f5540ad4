SELECT *, '雾港纸鸢' AS film_name FROM cross_report_dates
