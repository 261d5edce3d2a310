"""Example queries, each named after the function or operator it demonstrates on a full table.

Use them to preview a rule on a new extract before loading it, or as operator usage examples.
"""
