"""Entry point for ``python -m tabfit`` and ``spark-submit``."""

from tabfit.cli import main

if __name__ == "__main__":
    main()
