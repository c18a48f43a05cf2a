"""Entry point for ``python -m hindscore`` and ``spark-submit``."""

import sys

from hindscore.cli import main

sys.exit(main())
