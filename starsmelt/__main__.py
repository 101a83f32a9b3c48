"""CLI entry point for ``python -m starsmelt`` and ``spark-submit``."""

from starsmelt.cli import main

main()
