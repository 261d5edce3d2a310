"""Column expressions built only from Spark built-ins, so they run in Spark's generated code."""
