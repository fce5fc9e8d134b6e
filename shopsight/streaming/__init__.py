"""Structured Streaming jobs over arriving purchase-line and upload files."""
