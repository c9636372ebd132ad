"""Streaming jobs.

Each job is a function of `(stream, lake)` that takes any streaming DataFrame, processes all
available data and returns the stored table. The matching `stream_*` job replays a stored input table
through that function. Results are independent of row order and micro-batch boundaries.
"""
