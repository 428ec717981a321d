"""Paginated API listings of pins, locations and instances."""
