"""Entry point for `python -m tierlake` and `spark-submit`."""

import sys

from tierlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
