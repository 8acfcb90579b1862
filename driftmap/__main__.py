"""CLI entry point for ``python -m driftmap`` and ``spark-submit``."""

from driftmap.cli import main

if __name__ == "__main__":
    main()
