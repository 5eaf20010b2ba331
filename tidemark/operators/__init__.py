"""DataFrame-to-DataFrame operators: dedup, merges, conforming, identifiers and profiling."""
