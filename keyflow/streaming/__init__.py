"""Structured Streaming forms of the jobs: state, timers, windows and recovery."""
