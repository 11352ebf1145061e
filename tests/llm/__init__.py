"""Tests for the text and vector operators."""
