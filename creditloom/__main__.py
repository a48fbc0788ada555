"""CLI entry point for ``python -m creditloom``."""

import sys

from creditloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
