"""Entry point for ``python -m docflock`` and ``spark-submit``."""

import sys

from docflock.cli import main

if __name__ == "__main__":
    sys.exit(main())
