"""CLI entry point for ``python -m txnrisk`` and ``spark-submit txnrisk/__main__.py``."""

import sys

from txnrisk.cli import main

sys.exit(main())
