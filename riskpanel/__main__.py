"""CLI entry point for ``python -m riskpanel`` and ``spark-submit``."""

import sys

from riskpanel.cli import main

sys.exit(main())
