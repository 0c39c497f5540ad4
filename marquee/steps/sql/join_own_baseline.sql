SELECT c.*, if(isfinite(avg_session), avg_session, 0) AS avg_session
FROM filter_active_cinemas c LEFT JOIN accepted_baselines USING (cinema_code)
