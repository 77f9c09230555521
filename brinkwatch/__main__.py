"""Entry point for ``python -m`` and ``spark-submit``."""

from brinkwatch.cli import main

if __name__ == "__main__":
    main()
