SELECT l.*, if(isfinite(avg_session), avg_session, 0) AS avg_session
FROM semi_active_owner l LEFT JOIN accepted_baselines b ON b.cinema_code = l.compete_cinema_code
