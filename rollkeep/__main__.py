import sys

from rollkeep.cli import main

sys.exit(main())
