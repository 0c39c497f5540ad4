SELECT * FROM report_history
