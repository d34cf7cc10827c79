import sys

from farehouse.cli import main

sys.exit(main())
