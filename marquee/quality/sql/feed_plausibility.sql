WITH compared AS (
    SELECT f.*, t.session AS total,
           lag(people) OVER (PARTITION BY compete_cinema_code, film_name, film_date
                             ORDER BY fetch_date) AS earlier
    FROM ingest_competitor_films f
    LEFT JOIN ingest_competitor_totals t USING (compete_cinema_code, film_date, fetch_date)
)
SELECT *
FROM (SELECT compete_cinema_code, film_name, film_date, fetch_date, row_id,
             unnest([if(bo < 0 OR session < 0 OR people < 0, 'negative', NULL),
                     if(occupancy > 100, 'occupancy_over_100', NULL),
                     if(people > 0 AND bo > 1000 * people, 'wrong_unit', NULL),
                     if(session > total, 'above_total', NULL),
                     if(people < earlier, 'admissions_fell', NULL)]) AS problem
      FROM compared)
WHERE problem IS NOT NULL
