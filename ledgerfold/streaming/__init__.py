"""Structured Streaming jobs that incrementally update tables as transactions and requests arrive.

A transaction may arrive weeks after its booking date and must still be counted, so these streams do not drop late
rows with a watermark. Spark's state store would then grow without bound, so state lives in the stored table instead:
each micro-batch writes only the keys it changes and commits them together with its batch ID, which makes replays
idempotent. The changes for each key are merged into one row on read and during periodic compaction.
"""
