"""Spark analytics for streams of wiki edits: ingest, rollups, spike alerts and reports."""

__version__ = "0.2.0"
