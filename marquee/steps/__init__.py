"""Each step of the daily report as a standalone query over full tables.

Use these to debug a report value by inspecting the rows before and after a step. They call the
same operators as the report.
"""
