"""Streaming versions of the recurring jobs. Each produces the same stores as its batch equivalent.

Readings and snapshots can arrive days late and must still be processed, so no watermark could safely evict
Spark-managed state. The streams keep their state in date-partitioned stores instead: a micro-batch rewrites
only the affected key buckets in each date partition, and old partitions add no overhead until needed.
"""
