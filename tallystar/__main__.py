"""Entry point for ``python -m tallystar`` and for ``spark-submit``."""

import sys

from tallystar.cli import main

sys.exit(main())
