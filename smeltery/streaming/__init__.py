"""Structured Streaming jobs that update warehouse tables as feed data arrives.

No job uses a watermark, because orders can arrive weeks late and must not be dropped. Each job
starts and returns a query. By default the query processes all available data and stops; on restart
it resumes from its checkpoint in the warehouse. If a trigger `interval` is set, it keeps running.
"""
