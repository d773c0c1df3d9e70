"""Structured Streaming jobs that monitor log folders and keep stored tables up to date."""
