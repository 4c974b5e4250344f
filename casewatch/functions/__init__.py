"""Column expressions that read no data and work in both batch and streaming queries."""
