import sys

from readspark.cli import main

sys.exit(main())
