"""Data sources and sinks: the provider, the data lake layers and the warehouse."""
