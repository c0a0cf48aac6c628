"""Scans, sources and sinks: stored tables, the raw transfer feed, table versions."""
