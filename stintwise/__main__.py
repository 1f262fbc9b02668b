"""CLI entry point: ``python -m stintwise --help``."""

import sys

from stintwise.cli import main

sys.exit(main())
