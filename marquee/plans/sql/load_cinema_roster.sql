SELECT *, '' AS compete_cinema_code, '' AS compete_cinema_name FROM join_own_baseline
UNION ALL BY NAME
SELECT * FROM join_competitor_baseline
