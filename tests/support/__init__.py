"""Helpers that build log folders and compare results."""
