WITH successive AS (
    SELECT fetch_date AS later, lag(fetch_date) OVER (ORDER BY fetch_date) AS earlier
    FROM (SELECT DISTINCT fetch_date FROM load_screening_states)
), sides AS (
    SELECT *
    FROM load_screening_states
    JOIN (SELECT later, unnest([earlier, later]) AS fetch_date FROM successive) USING (fetch_date)
    WHERE film_date >= later
    QUALIFY count(DISTINCT fetch_date) OVER (PARTITION BY later, vista_cinema_name) = 2
)
SELECT later AS fetch_date, screening_id,
       CASE WHEN o.fetch_date IS NULL THEN 'added'
            WHEN n.fetch_date IS NULL THEN 'removed'
            WHEN o.status = '开启' AND n.status IS DISTINCT FROM '开启' THEN 'closed'
            WHEN n.status = '开启' AND o.status IS DISTINCT FROM '开启' THEN 'opened'
            WHEN o.film_name IS DISTINCT FROM n.film_name THEN 'film_changed'
            WHEN o.show_time <> n.show_time THEN 'moved' END AS change_kind,
       coalesce(n.vista_cinema_name, o.vista_cinema_name) AS vista_cinema_name,
       o.film_name AS old_film_name, n.film_name AS new_film_name,
       o.show_time AS old_show_time, n.show_time AS new_show_time, o.people AS old_people
FROM (SELECT * FROM sides WHERE fetch_date < later) o
FULL JOIN (SELECT * FROM sides WHERE fetch_date = later) n USING (later, screening_id)
WHERE change_kind IS NOT NULL
