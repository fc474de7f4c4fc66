"""Table I/O and the shared workspace directory for intermediate results."""
