"""Shared streaming utilities: query execution, arrival order validation and cross-batch state."""
