import sys

from trialhouse.cli import main

sys.exit(main())
