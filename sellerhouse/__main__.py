"""CLI entry point. Run with ``python -m sellerhouse`` or as a ``spark-submit`` script."""

import sys

from sellerhouse.cli import main

sys.exit(main())
