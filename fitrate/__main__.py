"""Entry point for ``python -m fitrate`` and ``spark-submit``."""

import sys

from fitrate.cli import main

if __name__ == "__main__":
    sys.exit(main())
