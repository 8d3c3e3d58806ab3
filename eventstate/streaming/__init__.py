"""Structured Streaming: landing the drop-file feeds, continuously maintained
state tables and incremental merges of late-arriving rows."""
