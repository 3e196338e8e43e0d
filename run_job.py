"""Entry point for spark-submit: `spark-submit [options] run_job.py COMMAND ...`"""

import sys

from churnlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
