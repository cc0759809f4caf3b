"""Restartable streaming jobs that incrementally update stored tables.

Readings and corrections can arrive months late, so no watermark could safely evict Spark's
streaming state. These jobs keep their state in their own tables instead of the state store, and
each micro-batch reads only the partitions it affects.
"""
