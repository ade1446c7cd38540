"""Structured Streaming jobs: incremental versions of the popularity, word-count and
nearest-center jobs, with checkpointed state and idempotent sinks."""
