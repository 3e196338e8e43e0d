"""`python -m churnlake COMMAND ...`"""

import sys

from churnlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
