WITH films AS (
    SELECT film_name FROM agg_cinema_film WHERE fetch_date = DATE '2025-07-22'
    UNION SELECT film_name FROM ingest_competitor_films WHERE fetch_date = DATE '2025-07-22'
), figures AS (
    SELECT fetch_date, film_date, cinema_code, cinema_name, compete_cinema_code,
           g.compete_cinema_name, film_name, avg_session,
           coalesce(o.bo, f.bo, 0)::DOUBLE AS bo,
           coalesce(o.people, f.people, 0) AS people,
           coalesce(o.session, f.session, 0) AS session,
           coalesce(round_even(o.people / nullif(o.seats, 0) * 10000, 0) / 10000 * 100,
                    f.occupancy, 0) AS occupancy,
           coalesce(a.cinema_session, t.session, 0) AS cinema_session
    FROM (SELECT *, unnest((SELECT list(film_name) FROM films)) AS film_name
          FROM cross_report_dates WHERE fetch_date = DATE '2025-07-22') g
    LEFT JOIN agg_cinema_film o USING (fetch_date, film_date, vista_cinema_name, film_name)
    LEFT JOIN agg_cinema_total a USING (fetch_date, film_date, vista_cinema_name)
    LEFT JOIN ingest_competitor_films f USING (fetch_date, film_date, compete_cinema_code, film_name)
    LEFT JOIN ingest_competitor_totals t USING (fetch_date, film_date, compete_cinema_code)
)
SELECT *, if(people = 0, 0, round_even(bo / people * 100, 0) / 100) AS avg_price,
       if(cinema_session = 0, 0, round_even(session / cinema_session * 10000, 0) / 10000 * 100)
           AS session_percent
FROM figures
QUALIFY max(session) OVER (PARTITION BY film_name, film_date, cinema_code) > 0
