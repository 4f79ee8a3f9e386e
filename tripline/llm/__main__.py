"""CLI for the text jobs: `python -m tripline.llm JOB DATA_DIR [--output DIR]`."""

from tripline.cli import main
from tripline.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
