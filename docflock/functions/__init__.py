"""Column expressions for text, vectors and time, using only Spark built-in functions."""
