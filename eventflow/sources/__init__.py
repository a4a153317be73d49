"""Readers: the message feed (batch and stream), landed files and settings."""
