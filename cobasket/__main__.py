"""CLI entry point for ``python -m cobasket`` and ``spark-submit``."""

from cobasket.cli import main

if __name__ == "__main__":
    main()
