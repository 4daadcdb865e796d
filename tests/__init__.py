"""Tests for the seatkeeper library."""
