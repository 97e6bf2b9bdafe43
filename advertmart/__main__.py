"""Entry point for ``python -m advertmart`` and for ``spark-submit``."""

import sys

from advertmart.cli import main

sys.exit(main())
