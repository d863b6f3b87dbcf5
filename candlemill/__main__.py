"""Command-line entry point: ``python -m candlemill --help``."""

import sys

from candlemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
