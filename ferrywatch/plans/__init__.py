"""Jobs that compose the operators: the lazy model, rebuilds, validation, ingestion and incremental updates."""
