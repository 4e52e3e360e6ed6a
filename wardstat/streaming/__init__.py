"""Structured Streaming jobs over extract rows as they land."""
