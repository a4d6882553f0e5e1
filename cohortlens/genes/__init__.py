"""V and J gene co-occurrence in annotated immune-receptor reads."""
