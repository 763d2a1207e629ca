"""Read-only audit reports on the state of the data lake."""
