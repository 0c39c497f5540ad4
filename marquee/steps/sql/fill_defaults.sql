SELECT * REPLACE (coalesce(bo, 0)::DECIMAL(28, 2) AS bo, coalesce(people, 0) AS people,
                  coalesce(session, 0) AS session, coalesce(occupancy, 0) AS occupancy,
                  coalesce(cinema_session, 0) AS cinema_session)
FROM union_own_competitor
