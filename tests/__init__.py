"""Test suite for fitrate."""
