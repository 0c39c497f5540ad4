SELECT * FROM load_screenings WHERE status = '开启'
