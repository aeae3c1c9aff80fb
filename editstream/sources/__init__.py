"""Readers and writers for the change feed, the edit topic, polled pages and databases."""
