"""Entry point for ``python -m nameloom`` and ``spark-submit``."""

import sys

from nameloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
