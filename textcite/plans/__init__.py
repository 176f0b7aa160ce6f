"""End-to-end batch jobs and incremental upkeep of stored tables."""
