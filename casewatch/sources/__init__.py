"""Readers and writers for tables, message logs, versioned stores, brokers and databases."""
