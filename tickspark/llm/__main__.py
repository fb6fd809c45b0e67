"""CLI entry point for the corpus jobs: `python -m tickspark.llm JOB DATA_DIR [options]`."""

import sys

from tickspark.cli import main
from tickspark.jobs import discover_jobs
from tickspark.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
