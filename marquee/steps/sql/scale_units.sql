SELECT row_id, f.bo, f.occupancy, p.bo AS bo_yuan, p.occupancy AS occupancy_percent
FROM competitor_film_feed f JOIN parsed_film_feed p USING (row_id)
