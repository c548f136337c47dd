"""Entry point for ``python -m monthwise`` and ``spark-submit``."""

from monthwise.cli import main

if __name__ == "__main__":
    main()
