"""Column expressions. All use Spark built-ins and support batch and streaming DataFrames."""
