"""Column expressions for titles, dates, numbers and report ratios. All run in the JVM.

The parsers take a column name and are written in SQL. Nearly every job uses them, and a SQL
expression needs one Py4J call where the equivalent tree of Column objects would need hundreds.
"""
