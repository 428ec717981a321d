"""Queries for delimited text, warehouse ingestion and stored SQL."""
