SELECT * REPLACE (bo::DOUBLE AS bo) FROM exact_comparisons WHERE fetch_date = DATE '2025-07-22'
