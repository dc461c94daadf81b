"""Data sources: stored tables, live feeds and replays."""
