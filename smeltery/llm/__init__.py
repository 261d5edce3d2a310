"""Text preparation for LLM training: filtering, deduplication, tokenization and archives.

Nothing else in the library imports this package. Unlike the warehouse code, it runs Python on the
executors, one Arrow batch at a time, while Spark handles all grouping and joins.
"""
