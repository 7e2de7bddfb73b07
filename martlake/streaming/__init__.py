"""Structured Streaming jobs: continuous landing, running counts and scoring."""
