"""Structured Streaming jobs over the landing feed."""

__all__ = [
]
