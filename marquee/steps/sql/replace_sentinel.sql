SELECT row_id, avg_price, occupancy, if(avg_price = '-', '0', avg_price) AS price_text,
       if(occupancy = '-', '0', occupancy) AS occupancy_text
FROM competitor_film_feed
