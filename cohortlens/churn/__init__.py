"""Subscriber churn: cohort preparation, retention curves and survival models."""
