"""``python -m pedalytics <report> --data DIR [--out DIR] [--param name=value]``."""

import sys

from pedalytics.cli import main

sys.exit(main())
