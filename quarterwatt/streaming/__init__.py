"""Streaming jobs that incrementally update tables from files in the landing zone.

Most streams accept arbitrarily late data, so they keep their state in persisted tables (see
``upserts``). Streams that must emit final results only once use a watermark and Spark's state
store instead, and write late rows to a separate table (see ``watermarks``).
"""
