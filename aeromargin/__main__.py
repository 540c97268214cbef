"""Entry point for ``python -m aeromargin`` and for ``spark-submit``."""

import sys

from aeromargin.cli import main

sys.exit(main())
