"""Spark jobs for licence governance and usage auditing of a seat-licensed service."""

from seatkeeper.settings import Service, Settings

__all__ = ["Service", "Settings"]
