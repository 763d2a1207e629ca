"""DataFrame transformations between data lake tiers, and skew-safe operators shared across jobs."""
