SELECT *
FROM (SELECT DISTINCT * FROM competitor_links WHERE cinema_code <> '' AND compete_cinema_code <> '')
QUALIFY count(*) OVER (PARTITION BY cinema_code, compete_cinema_code) = 1
