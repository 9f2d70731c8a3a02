"""Entry point for `python -m feedloom` and spark-submit."""

import sys

from feedloom.cli import main

sys.exit(main())
