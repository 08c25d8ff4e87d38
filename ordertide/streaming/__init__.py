"""Structured Streaming jobs: sources to sinks with watermarks, state and checkpoints."""
