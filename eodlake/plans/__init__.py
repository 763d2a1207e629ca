"""Jobs that move loads between storage tiers. Each can run independently and be rerun after an interruption."""
