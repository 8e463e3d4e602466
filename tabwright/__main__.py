"""CLI entry point for ``python -m tabwright`` and ``spark-submit``."""

from tabwright.cli import main

if __name__ == "__main__":
    main()
