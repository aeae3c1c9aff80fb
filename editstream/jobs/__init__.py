"""Idempotent batch jobs that populate, merge into and repair stored tables."""
