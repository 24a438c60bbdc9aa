"""CLI entry point for ``python -m viewtide`` and ``spark-submit viewtide/__main__.py``."""

from viewtide.cli import main

if __name__ == "__main__":
    main()
