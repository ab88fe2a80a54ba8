"""Operators of tallyloom."""
