"""CLI entry point for ``python -m ampyard`` and ``spark-submit``."""

from ampyard.cli import main

if __name__ == "__main__":
    main()
