"""CLI entry point for ``python -m creditloom.llm``."""

import sys

from creditloom.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
