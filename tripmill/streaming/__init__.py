"""Structured Streaming jobs that update tables incrementally as files arrive.

Trips can arrive arbitrarily late and some are dated years in the future, so a watermark would
drop valid rows. No job here uses one. Unbounded state is persisted in tables, and each
micro-batch rewrites only the month partitions that its rows can affect.
"""
