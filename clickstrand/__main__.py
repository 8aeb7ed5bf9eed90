import sys

from clickstrand.cli import main

sys.exit(main())
