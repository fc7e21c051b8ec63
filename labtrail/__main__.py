"""Entry point for `python -m labtrail` and spark-submit."""

import sys

from labtrail.cli import main

sys.exit(main())
