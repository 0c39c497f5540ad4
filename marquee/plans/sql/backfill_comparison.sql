SELECT * REPLACE (bo::DOUBLE AS bo) FROM exported_comparisons
