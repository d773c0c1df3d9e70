"""Storage for job output: shared scratch space and persistent result tables."""
