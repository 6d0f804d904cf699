"""Storage I/O for extracts, landed files, model outputs and stored tables."""
