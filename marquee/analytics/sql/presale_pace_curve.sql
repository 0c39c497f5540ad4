WITH usable AS (SELECT * FROM load_screening_states WHERE status = '开启' AND people IS NOT NULL)
SELECT film_name, s.days_ahead, count(*) AS screenings, count(*) FILTER (s.people = 0) AS unsold,
       sum(s.people)::BIGINT AS sold, sum(f.people)::BIGINT AS final_people,
       sold / nullif(final_people, 0) AS sold_share
FROM usable s JOIN usable f USING (screening_id, film_name, film_date)
WHERE s.days_ahead >= 0 AND f.days_ahead = -1
GROUP BY film_name, s.days_ahead
