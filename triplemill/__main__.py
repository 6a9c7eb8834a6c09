import sys

from triplemill.cli import main

sys.exit(main())
