SELECT file_name, screening_id, bo, people, bo::DOUBLE / nullif(people, 0) AS price,
       round_even(price * 100, 0) / 100 AS rounded_price
FROM screening_exports
