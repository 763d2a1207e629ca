"""Models trained on warehouse data. Spark aggregates the data; only small, bounded summaries are collected."""
