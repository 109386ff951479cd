"""Structured Streaming: file-stream sources, idempotent sinks and the
labelling stream jobs."""
