"""Structured Streaming versions of the batch steps, reading from file sources.

These jobs accept arbitrarily late data, so a state store could never evict entries. They keep their
state in tables instead, and read only the partitions affected by each micro-batch. A job's `grain`
selects daily or monthly partitions.
"""
