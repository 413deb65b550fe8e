"""CLI entry point for ``python -m offblock`` and spark-submit."""

import sys

from offblock.cli import main

if __name__ == "__main__":
    sys.exit(main())
