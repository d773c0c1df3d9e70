"""Executor metrics and their correlation with task failures."""
