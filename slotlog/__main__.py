"""Command-line entry: ``python -m slotlog <job> ...``."""

import sys

from slotlog.plans.jobs import main

sys.exit(main())
