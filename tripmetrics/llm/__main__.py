"""The command line of the corpus jobs: ``python -m tripmetrics.llm JOB --data-dir FOLDER [--output-dir FOLDER]``."""

from tripmetrics.cli import main
from tripmetrics.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
