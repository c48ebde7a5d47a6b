"""Structured Streaming jobs.

Each job takes a warehouse, a streaming DataFrame and a dedicated checkpoint directory, and returns a
``DataStreamWriter`` for the caller to set a trigger on and start. The final table contents are independent
of micro-batch boundaries and restarts.
"""
