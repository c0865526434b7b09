"""Streaming jobs that incrementally update tables as readings and contract rows arrive.

Corrections can arrive months late and must still be applied, so there is no watermark. Where
possible, batches are written statelessly and versions are resolved by a rule that is unaffected by
arrival order or duplicates. Banding and peak demand depend on other readings from the same day,
which they keep in Spark's state store. In both cases, retrying a failed batch is idempotent.
"""
