"""Sources of tallyloom."""
