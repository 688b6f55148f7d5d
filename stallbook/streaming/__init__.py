"""Structured Streaming jobs.

``start_*`` functions take a streaming DataFrame of raw records and return the running query. ``stream_*``
entry points replay an archived table through the same query, with restarts, and return the final table.
"""
