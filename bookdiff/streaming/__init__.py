"""Structured Streaming loads of landed snapshot export files."""
