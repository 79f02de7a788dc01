"""CLI entry point for ``python -m firstcart``."""

import sys

from firstcart.cli import main

if __name__ == "__main__":
    sys.exit(main())
