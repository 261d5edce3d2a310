"""Incremental loads that apply change feeds to stored tables between full loads.

Every merge writes to both bronze and silver, so merged changes survive a silver reload and are
only overwritten by the next full extract. Bronze records each merged row's extraction timestamp,
so merges are idempotent and feeds can arrive out of order.

Only rows affected by a feed are cleansed again. Order lines are appended. For customers and
products, unaffected rows are copied into the next table version.
"""
