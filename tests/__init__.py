"""Test suite for tablework."""
