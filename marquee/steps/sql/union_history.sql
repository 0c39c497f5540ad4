SELECT * FROM report_history
UNION ALL BY NAME
SELECT * FROM presale_comparison WHERE NOT (SELECT snapshot_exists FROM agg_snapshot_exists)
