"""Entry point for ``python -m adtally``; can also be passed to ``spark-submit``."""

from adtally.cli import main

if __name__ == "__main__":
    main()
