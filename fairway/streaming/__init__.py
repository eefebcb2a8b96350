"""Structured Streaming jobs that incrementally update stored results as listings, pages and report rows arrive."""
