"""Structured Streaming jobs. All of them resume from a checkpoint and never drop late data."""
