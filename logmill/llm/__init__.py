"""Operators for preparing LLM training data from a corpus. The rest of the library does not depend on them."""
