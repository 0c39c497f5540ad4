"""Ingestion and reporting jobs composed from sources, operators and sinks."""
