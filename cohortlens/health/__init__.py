"""Health survey responses, profiled by diabetes class."""
