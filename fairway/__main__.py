"""CLI entry point for ``python -m fairway`` and ``spark-submit fairway/__main__.py``."""

from fairway.cli import main

if __name__ == "__main__":
    main()
