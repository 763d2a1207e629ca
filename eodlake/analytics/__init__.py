"""Market statistics computed from the current bars in the warehouse."""
