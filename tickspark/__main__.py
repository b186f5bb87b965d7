"""Entry point of ``python -m tickspark``."""

import sys

from tickspark.cli import main

sys.exit(main())
