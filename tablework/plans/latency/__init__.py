"""Storage notifications and their delivery latencies."""
