"""CLI entry point: ``python -m ledgerfold --help``."""

import sys

from ledgerfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
