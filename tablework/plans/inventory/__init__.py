"""Object store inventory queries."""
