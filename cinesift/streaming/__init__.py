"""Structured Streaming versions of the loads and aggregates.

Progress lives in a checkpoint folder (offsets, commits and operator state),
and output goes to sinks that commit per micro-batch, so a query can be
stopped and restarted at any point without losing or repeating input rows.
"""
