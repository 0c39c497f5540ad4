-- The film's comparison on every slot of the calendar, box office in exact yuan.
SELECT *, '雾港纸鸢' AS film_name,
       if(people = 0, 0, round_even(bo::DOUBLE / people * 100, 0) / 100) AS avg_price,
       if(cinema_session = 0, 0, round_even(session / cinema_session * 10000, 0) / 10000 * 100)
           AS session_percent
FROM fill_defaults
