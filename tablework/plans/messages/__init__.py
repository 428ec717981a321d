"""Queued jobs and remote calls."""
