SELECT unnest((SELECT list(s) FROM calendar_slots s), recursive := true), *
FROM load_cinema_roster
