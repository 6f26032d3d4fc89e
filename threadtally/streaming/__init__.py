"""Streaming jobs that incrementally update tables as files arrive.

Posts can be captured weeks late and must not be dropped, so watermarks can't be used to evict
state. State is therefore kept in partitioned tables on shared storage rather than in executor
state stores, and each micro-batch reads and rewrites only the affected partitions.

By default, a job processes the files that have arrived since its last run in the same warehouse
and returns its table; its ``TriggerConfig`` can keep it running instead. Results don't depend on
arrival order, batch size or restarts.
"""
