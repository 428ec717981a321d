"""Change data capture (CDC) queries for the keyed table."""
