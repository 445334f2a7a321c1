"""Structured Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so there is no watermark for evicting state. State that
grows with the data is therefore kept in stored tables, where it can be processed by batch
operators that handle hot keys. Only state bounded by the number of calendar periods is kept in
Spark's state store.
"""
