"""Structured Streaming jobs that follow event logs while applications run."""
