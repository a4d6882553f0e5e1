"""Parse raw flight delay lines and isolate a hot origin airport in dedicated partitions."""
