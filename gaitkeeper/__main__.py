"""Entry point for `python -m gaitkeeper` and `spark-submit`."""

import sys

from gaitkeeper.cli import main

sys.exit(main())
