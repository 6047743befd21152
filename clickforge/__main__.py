"""Entry point for ``python -m clickforge`` and ``spark-submit``."""

from clickforge.cli import main

if __name__ == "__main__":
    main()
