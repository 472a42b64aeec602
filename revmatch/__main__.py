"""Run the CLI with `python -m revmatch`, or pass this file to `spark-submit`."""

import sys

from revmatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
