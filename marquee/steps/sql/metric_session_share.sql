SELECT * EXCLUDE (bo, people, seats),
       round_even(session / cinema_session * 10000, 0) / 10000 * 100 AS session_percent
FROM daily_film_stats
