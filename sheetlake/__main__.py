import sys

from sheetlake.cli import main

sys.exit(main())
