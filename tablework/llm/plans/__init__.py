"""Named queries over a corpus directory, with DuckDB equivalents where expressible in SQL."""
