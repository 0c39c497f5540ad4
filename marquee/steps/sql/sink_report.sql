SELECT * FROM project_report_layout
