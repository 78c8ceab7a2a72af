import sys

from pricefold.cli import main

sys.exit(main())
