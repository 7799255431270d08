"""Entry point for ``python -m newssift`` and for spark-submit."""

import sys

from newssift.cli.main import main

sys.exit(main())
