"""Tests for the operators that prepare LLM training text. All test data is synthetic."""
