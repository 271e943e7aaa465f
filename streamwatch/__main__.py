"""CLI entry point for ``python -m streamwatch`` and ``spark-submit``."""

from streamwatch.cli import main

if __name__ == "__main__":
    main()
