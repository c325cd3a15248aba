"""CLI entry point for ``python -m linkatlas`` and ``spark-submit``."""

from linkatlas.cli import main

if __name__ == "__main__":
    main()
