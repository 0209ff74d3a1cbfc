"""Structured Streaming: incremental, restartable ingest of the game log."""
