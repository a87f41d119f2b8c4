"""CLI entry point: ``python -m offerflow`` or ``spark-submit offerflow/__main__.py``."""

import sys

from offerflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
