SELECT cinema_code, cinema_name, vista_cinema_name FROM accepted_cinemas WHERE op_status = 1
