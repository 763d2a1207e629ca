"""CLI entry point. Run ``python -m eodlake`` or pass this file to ``spark-submit``."""

import sys

from eodlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
