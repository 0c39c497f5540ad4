SELECT * FROM load_screenings WHERE film_name = '雾港纸鸢'
