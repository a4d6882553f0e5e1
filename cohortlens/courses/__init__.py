"""Instructor joins, search and ranking for an online course catalogue."""
