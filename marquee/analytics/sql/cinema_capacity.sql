WITH usable AS (
    SELECT cinema_code, count(*) AS n, avg(seats) AS hall_seats
    FROM cinema_halls WHERE seats > 0 GROUP BY ALL
), spans AS (
    SELECT cinema_code, weekday, date_diff('minute', try(opens::TIME), try(closes::TIME)) AS span
    FROM opening_hours
    WHERE regexp_full_match(opens || '/' || closes || '/', '(([01][0-9]|2[0-3]):[0-5][0-9]/){2}')
), longest AS (
    SELECT cinema_code, weekday, max(if(span > 0, span, span + 1440))::INT AS open_minutes
    FROM spans GROUP BY ALL
)
SELECT film_date, cinema_code, coalesce(n, 0) AS halls, hall_seats, open_minutes,
       if(n IS NULL OR open_minutes IS NULL, 'baseline', 'halls') AS basis,
       if(basis = 'halls', n * (open_minutes // 150), greatest(floor(avg_session), 0))::BIGINT
           AS capacity,
       cinema_session, capacity - cinema_session AS free_slots
FROM (SELECT *, isodow(film_date) AS weekday FROM presale_comparison WHERE compete_cinema_code = '')
LEFT JOIN usable USING (cinema_code)
LEFT JOIN longest USING (cinema_code, weekday)
