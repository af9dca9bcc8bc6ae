"""``python -m linecraft``: run a file-to-file job (see :mod:`linecraft.cli`)."""

import sys

from linecraft.cli import main

sys.exit(main())
