"""Entry point for ``python -m seatkeeper`` and ``spark-submit``."""

import sys

from seatkeeper.cli import main

if __name__ == "__main__":
    sys.exit(main())
