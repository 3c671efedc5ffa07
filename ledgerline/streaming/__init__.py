"""Structured Streaming forms of the jobs: keyed state, sinks and a runner."""
