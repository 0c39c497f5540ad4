-- Every raw title with its clean one.
SELECT raw_title,
       nullif(regexp_replace(regexp_replace(raw_title, '（[^）\n]*）|\([^)\n]*\)', '', 'g'),
                             '[\p{Z}\x09-\x0D\x1C-\x1F\x85]', '', 'g'), '') AS clean_title
FROM (SELECT film_name FROM screening_exports
      UNION SELECT film_name FROM competitor_film_feed) t(raw_title)
WHERE raw_title IS NOT NULL
