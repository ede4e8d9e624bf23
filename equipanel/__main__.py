"""CLI entry point for `python -m equipanel` and `spark-submit`."""

import sys

from equipanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
