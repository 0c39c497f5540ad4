WITH compared AS (
    SELECT *, (vista_cinema_name, film_name, show_time, status, seats) AS described,
           described IS DISTINCT FROM
               lag(described) OVER (PARTITION BY screening_id ORDER BY fetch_date) AS opens
    FROM load_screening_states
), versions AS (
    SELECT screening_id, version_no, min(fetch_date) AS valid_from,
           vista_cinema_name, film_name, show_time, status, seats, count(*) AS exports
    FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY screening_id ORDER BY fetch_date))::INT
                        AS version_no
          FROM compared)
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY screening_id ORDER BY version_no) AS valid_to
FROM versions
