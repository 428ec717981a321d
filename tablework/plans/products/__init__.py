"""Product CSV files partitioned by supplier."""
