"""Command-line entry point for the corpus jobs: `python -m toolcast.llm JOB --data-dir FOLDER [options]`."""

from toolcast.cli import get_module_jobs, main
from toolcast.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
