"""Structured Streaming jobs that incrementally update tables as raw files arrive.

Late data is always accepted, so there is no watermark and Spark's state store could never evict anything. The jobs
keep their state in the stored tables instead, and each micro-batch rewrites only the affected partitions.
"""
