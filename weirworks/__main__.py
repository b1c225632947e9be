"""Command-line entry point: `python -m weirworks --help`."""

import sys

from weirworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
