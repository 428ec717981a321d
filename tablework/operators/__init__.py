"""Generic, table-agnostic DataFrame operators used to build the jobs."""
