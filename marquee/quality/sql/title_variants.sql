SELECT raw_title, clean_title AS film_name,
       (SELECT count(*) FROM screening_exports e WHERE e.film_name = raw_title) AS export_rows,
       (SELECT count(*) FROM competitor_film_feed f WHERE f.film_name = raw_title) AS feed_rows,
       count(*) OVER (PARTITION BY clean_title) AS spellings,
       coalesce(regexp_matches(clean_title, '[()（）]'), false) AS leftover_bracket
FROM clean_titles
