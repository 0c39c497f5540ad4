SELECT * EXCLUDE (session, seats),
       if(people = 0, 0, round_even(bo::DOUBLE / people * 100, 0) / 100) AS avg_price
FROM agg_cinema_film
