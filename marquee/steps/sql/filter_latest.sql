SELECT * FROM load_screenings WHERE is_latest = '是'
