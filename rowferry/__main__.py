"""Entry point for `python -m rowferry`, also usable as the spark-submit application file."""

import sys

from rowferry.cli import main

sys.exit(main())
