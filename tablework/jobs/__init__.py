"""Batch jobs, one module per domain. Jobs take DataFrames and paths as arguments."""
