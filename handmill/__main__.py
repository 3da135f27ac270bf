"""CLI entry point: `python -m handmill --help`."""

import sys

from handmill.cli import main

sys.exit(main())
