"""CLI entry point for the corpus jobs: ``python -m clanlens.llm JOB DATA_DIR [options]``."""

from clanlens.catalog import discover_jobs
from clanlens.cli import main
from clanlens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
