"""CLI entry point for ``python -m gameflow`` and ``spark-submit``."""

from gameflow.cli import main

if __name__ == "__main__":
    main()
