"""Entry point for ``python -m clipdex`` and for ``spark-submit``."""

import sys

from clipdex.cli import main

if __name__ == "__main__":
    sys.exit(main())
