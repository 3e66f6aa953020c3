"""CLI entry point for `python -m flowsieve` and `spark-submit flowsieve/__main__.py`."""

import sys

from flowsieve.cli import main

sys.exit(main())
