"""CLI entry point for ``python -m clanlens`` and ``spark-submit``."""

from clanlens.cli import main

main()
