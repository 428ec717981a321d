"""Keyed item tables, with columns ``pk``, ``sk`` and an ``attrs`` map of tagged values.

Reads and writes arrive as request tables and are processed in bulk using joins.
"""
