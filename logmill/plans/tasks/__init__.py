"""Task analysis: skew, memory, failures, retries and cluster load."""
