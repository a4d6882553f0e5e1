"""Survival analysis of right-censored durations, without collecting subjects to the driver."""
