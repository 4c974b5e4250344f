"""Batch jobs. Each job commits its tables and outgoing messages atomically."""
