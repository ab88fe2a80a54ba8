"""Streaming of tallyloom."""
