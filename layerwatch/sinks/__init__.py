"""Sinks for batch results: tables with atomic overwrites and upserts."""
