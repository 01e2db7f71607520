"""Structured Streaming jobs: topic sources, stream scoring, quarantine and restarts."""
