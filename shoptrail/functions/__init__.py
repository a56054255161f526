"""Column expressions shared by all jobs, using only Spark's built-in functions."""
