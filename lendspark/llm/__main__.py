"""Command-line entry point for the corpus jobs."""

import sys

from lendspark.cli import main
from lendspark.llm import jobs
from lendspark.plans.catalog import discover_jobs

sys.exit(main(jobs=discover_jobs(jobs)))
