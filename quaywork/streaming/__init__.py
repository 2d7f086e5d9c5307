"""Stream consumers with checkpointing and exactly-once table writes."""
