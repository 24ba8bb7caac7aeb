"""Structured Streaming jobs: the detection stream in each output mode and the
jobs that keep the lookup, the history and the event archive."""
