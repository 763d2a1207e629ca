"""Structured Streaming versions of the lake's jobs, driven by incoming files.

Rows can arrive arbitrarily late, so no job uses a watermark to drop them. Per-bar state is kept in
partitioned tables rather than a state store, which would have to hold the entire lake, and each micro-batch
reads only the partitions it needs. Shuffle and write volumes scale with the size of the micro-batch, not
with the stored data, and every micro-batch is idempotent.
"""
