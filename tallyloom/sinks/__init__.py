"""Sinks of tallyloom."""
