SELECT file_name, screening_id, show_time, parsed_time FROM parsed_exports
