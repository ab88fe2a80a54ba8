"""Functions of tallyloom."""
