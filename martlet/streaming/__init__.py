"""Structured Streaming jobs over the intraday export."""
