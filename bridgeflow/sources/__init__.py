"""Input table readers and persisted table management."""
