"""Structured Streaming jobs: the incremental ingest of landed runs and the
checkpointed landing monitors."""
