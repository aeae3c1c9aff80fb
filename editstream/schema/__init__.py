"""Schemas for the stored tables."""
