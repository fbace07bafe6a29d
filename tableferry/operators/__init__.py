"""DataFrame operators: profiling, checks, reconciliation, keys, ordering, loads and verdicts."""
