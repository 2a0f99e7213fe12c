"""Command-line entry point for the corpus jobs: ``python -m creditloom.llm JOB FOLDER``."""

from creditloom.cli import main
from creditloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
