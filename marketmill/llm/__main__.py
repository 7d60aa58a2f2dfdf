"""CLI entry point for the corpus reports: `python -m marketmill.llm <job> <source> [options]`."""

from marketmill.cli import main
from marketmill.llm import jobs
from marketmill.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
