"""Read, write and index queries for the keyed table."""
