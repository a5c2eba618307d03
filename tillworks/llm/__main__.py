"""Entry point for running the corpus jobs with `python -m tillworks.llm` or spark-submit."""

from tillworks.cli import main
from tillworks.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
