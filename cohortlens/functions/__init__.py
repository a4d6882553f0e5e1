"""Column expressions that compile to built-in Spark functions."""
