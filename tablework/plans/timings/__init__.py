"""Startup and read time samples."""
