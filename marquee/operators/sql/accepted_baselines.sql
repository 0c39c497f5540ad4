SELECT * FROM (SELECT DISTINCT * FROM session_baselines WHERE cinema_code <> '')
QUALIFY count(*) OVER (PARTITION BY cinema_code) = 1
