"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job produces the same tables regardless of micro-batch boundaries or restarts: its writes are either idempotent
or tagged with the batch ID, which the store commits only once. Most of the tables are keyed (`sources.keyed`), so a
batch writes only the rows that it changes.
"""
