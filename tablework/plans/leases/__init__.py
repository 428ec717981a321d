"""Lease-based lock requests."""
