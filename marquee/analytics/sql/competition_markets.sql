WITH RECURSIVE ties(one, other) AS (
    SELECT cinema_code, compete_cinema_code FROM semi_active_owner
    UNION SELECT compete_cinema_code, cinema_code FROM semi_active_owner
), reached(code, member) AS (
    SELECT code, code
    FROM (SELECT one FROM ties UNION SELECT cinema_code FROM filter_active_cinemas) t(code)
    UNION
    SELECT code, other FROM reached JOIN ties ON one = member
)
SELECT code, code IN (SELECT cinema_code FROM filter_active_cinemas) AS is_own,
       min(member) AS market_code, count(*) AS market_size, count(cinema_code) AS market_own
FROM reached LEFT JOIN filter_active_cinemas ON cinema_code = member
GROUP BY code
