import sys

from matchlake.cli import main

sys.exit(main())
