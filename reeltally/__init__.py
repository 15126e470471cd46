"""Viewing analytics for a video service, from raw player events to dashboard metrics."""

__version__ = "0.1.0"
