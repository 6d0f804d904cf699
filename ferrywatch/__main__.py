"""CLI entry point for ``python -m ferrywatch`` and ``spark-submit``."""

from ferrywatch.cli import main

raise SystemExit(main())
