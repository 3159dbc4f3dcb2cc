"""Structured Streaming jobs over the live activity log.

Events are counted no matter how late they arrive, so watermarks cannot be used to finalize windows or
evict event IDs from the state store. Instead, the jobs persist their history in date-partitioned tables.
Each micro-batch reads only the affected partitions and writes only the affected keys.
"""
