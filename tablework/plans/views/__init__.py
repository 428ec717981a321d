"""Page view counters."""
