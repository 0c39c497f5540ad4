SELECT row_id, f.session, f.people, f.avg_price,
       p.session AS session_count, p.people AS people_count, p.avg_price AS price
FROM competitor_film_feed f JOIN parsed_film_feed p USING (row_id)
