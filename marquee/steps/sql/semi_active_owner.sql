SELECT * FROM accepted_links WHERE cinema_code IN (SELECT cinema_code FROM filter_active_cinemas)
