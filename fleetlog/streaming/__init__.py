"""Forwarded log lines: following, routing, framing, labelling and counting.

The transformations in :mod:`fleetlog.streaming.lines` take batch or
streaming DataFrames alike; :mod:`fleetlog.streaming.jobs` runs them as
checkpointed Structured Streaming queries.
"""
