"""Conversion between typed rows and tagged items."""
