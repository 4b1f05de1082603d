"""Launcher: ``python -m transitslice ...`` or ``spark-submit transitslice/__main__.py ...``."""

import sys

from transitslice.cli import main

if __name__ == "__main__":
    sys.exit(main())
