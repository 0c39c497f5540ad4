WITH peers AS (
    SELECT film_date, cinema_code,
           sum(session)::BIGINT AS peer_session, sum(cinema_session)::BIGINT AS peer_total
    FROM presale_comparison
    WHERE compete_cinema_code <> '' AND cinema_session > 0
    GROUP BY ALL
)
SELECT film_date, cinema_code, session, cinema_session, occupancy, peer_session, peer_total,
       (cinema_session * peer_session) // peer_total
           + ((cinema_session * peer_session) % peer_total > 0)::INT - session AS shortfall,
       greatest(floor(avg_session)::BIGINT - cinema_session, 0) AS headroom
FROM presale_comparison JOIN peers USING (film_date, cinema_code)
WHERE compete_cinema_code = '' AND shortfall > 0
