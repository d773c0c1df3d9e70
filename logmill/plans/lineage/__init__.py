"""Table usage and lineage for logged queries."""
