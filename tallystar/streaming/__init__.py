"""Streaming loads that ingest files from a landing directory. Each can be stopped and restarted at any time.

Permanent state, such as previously seen keys, is kept in tables rather than Spark's state store:
no watermark bounds late data, and the first row for each key is chosen by arrival order.
"""
