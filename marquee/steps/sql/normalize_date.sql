SELECT row_id, f.film_date, f.fetch_date,
       p.film_date AS parsed_film_date, p.fetch_date AS parsed_fetch_date
FROM competitor_film_feed f JOIN parsed_film_feed p USING (row_id)
