"""Table export jobs that can be safely interrupted and rerun at any point."""
