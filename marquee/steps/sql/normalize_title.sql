SELECT file_name, screening_id, film_name, clean_title FROM parsed_exports
