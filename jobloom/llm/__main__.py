"""Run a corpus job from the command line: ``python -m jobloom.llm <job> <data folder> [options]``."""

from jobloom.__main__ import main
from jobloom.job_list import discover_jobs
from jobloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
