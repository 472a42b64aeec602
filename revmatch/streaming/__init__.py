"""Structured Streaming implementations of the core jobs.

The jobs use no watermark, so results stay exact for arbitrarily late data. State is persisted in
tables, each sorted by the key that micro-batches use for lookups.
"""
