"""``python -m basketry``: run one job (see ``basketry.cli``)."""

import sys

from basketry.cli import main

sys.exit(main())
