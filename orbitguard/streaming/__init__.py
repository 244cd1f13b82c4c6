"""Structured Streaming jobs: readings and export files as they land."""
