"""Entry point for ``python -m reeltide`` and for ``spark-submit``."""

from reeltide.cli import main

if __name__ == "__main__":
    main()
