"""Entry point for ``python -m starwharf`` and ``spark-submit``."""

import sys

from starwharf.cli import main

if __name__ == "__main__":
    sys.exit(main())
