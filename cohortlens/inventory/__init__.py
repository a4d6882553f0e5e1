"""Inventory of all input tables, used to validate a data delivery before running the jobs."""
