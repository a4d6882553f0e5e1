"""Fuel debit cards: consumption by customer segment and data quality checks."""
