"""Inventory and completeness checks for log folders."""
