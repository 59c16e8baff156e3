"""Reusable DataFrame transformations that never shuffle a large group into a single task."""
