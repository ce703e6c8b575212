"""Structured Streaming jobs.

Each job takes an input stream and a checkpoint location, and returns the started query. A ``live``
query runs until it is stopped; otherwise it processes the available data and terminates. Final
results are independent of batch boundaries, batch order and restarts.
"""
