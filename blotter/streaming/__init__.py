"""Structured Streaming jobs for incoming exports and the change feed.

Records may arrive arbitrarily late, so Spark cannot use a watermark to evict state. State is therefore
stored in partitioned tables next to the output rather than on the executors, and each micro-batch reads
only the partitions that its rows can affect.
"""
