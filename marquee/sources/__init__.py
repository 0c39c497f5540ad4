"""Readers for input tables, CSV exports, workbooks and relational databases."""
