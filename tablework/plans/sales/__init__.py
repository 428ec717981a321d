"""Daily and monthly sales tables."""
