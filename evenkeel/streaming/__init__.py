"""Structured Streaming jobs. All retain late data and recover from restarts without losing or duplicating rows."""
