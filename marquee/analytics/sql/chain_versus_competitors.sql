SELECT fetch_date, film_date, side, count(*) AS cinemas, count(*) FILTER (m.session > 0) AS showing,
       sum(m.bo)::DECIMAL(28, 2) AS bo, sum(m.people)::BIGINT AS people,
       sum(m.session)::BIGINT AS session, sum(m.cinema_session)::BIGINT AS cinema_session,
       sum(m.bo)::DOUBLE / nullif(sum(m.people), 0) AS avg_price,
       sum(m.session) / nullif(sum(m.cinema_session), 0) AS session_share
FROM (SELECT DISTINCT fetch_date, film_date,
             if(compete_cinema_code = '', 'own', 'competitor') AS side,
             if(compete_cinema_code = '', cinema_code, compete_cinema_code) AS member,
             bo, people, session, cinema_session
      FROM exported_comparisons) m
GROUP BY fetch_date, film_date, side
