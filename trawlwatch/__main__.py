"""Entry point for ``python -m trawlwatch`` and for spark-submit."""

import sys

from trawlwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
