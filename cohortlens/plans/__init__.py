"""Distributed execution patterns: checkpoints, range partitioning, skew joins and Arrow blocks."""
