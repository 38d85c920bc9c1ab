"""``python -m tripflow``: run a batch job (see :mod:`tripflow.cli`)."""

import sys

from tripflow.cli import main

sys.exit(main())
