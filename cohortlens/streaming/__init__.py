"""Shared streaming utilities: file sources, query execution and updatable tables."""
