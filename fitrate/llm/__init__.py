"""Prepare text for training language models: score, scan, deduplicate, search, mix and pack."""
