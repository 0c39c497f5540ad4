SELECT * FROM (SELECT DISTINCT * FROM own_cinemas WHERE cinema_code <> '')
QUALIFY count(*) OVER (PARTITION BY cinema_code) = 1
