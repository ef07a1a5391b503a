"""``python -m leaguelens``: see ``leaguelens.cli``."""

import sys

from leaguelens.cli import main

sys.exit(main())
