"""Entry point for `python -m clicksieve`."""

import sys

from clicksieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
