import sys

from lendspark.cli import main

sys.exit(main())
