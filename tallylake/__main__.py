"""Entry point for ``python -m tallylake`` and the application file for ``spark-submit``."""

import sys

from tallylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
