SELECT file_path,
       try_strptime(regexp_extract(file_path, '(^|/)SessionRevenue_(\d{8})\.csv$', 2), '%Y%m%d')::DATE
           AS fetch_date,
       strlen(content) AS bytes
FROM landing_files
WHERE fetch_date IS NOT NULL
