"""Entry point for ``python -m starplay`` and spark-submit."""

import sys

from starplay.cli import main

if __name__ == "__main__":
    sys.exit(main())
