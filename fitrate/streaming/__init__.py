"""Structured Streaming jobs that incrementally update stored results as input files arrive."""
