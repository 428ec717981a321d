"""Prepare text for language model training: cleaning, deduplication, formatting and packing."""
