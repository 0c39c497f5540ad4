SELECT *
FROM competitor_film_feed
WHERE nullif(compete_cinema_code, '') IN (SELECT compete_cinema_code FROM competitor_links)
