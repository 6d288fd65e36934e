"""Incremental, restartable ingestion of landing listings files."""
