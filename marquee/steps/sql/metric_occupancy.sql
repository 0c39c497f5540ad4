SELECT * EXCLUDE (session, bo),
       if(seats = 0, 0, round_even(people / seats * 10000, 0) / 10000 * 100) AS occupancy
FROM agg_cinema_film
