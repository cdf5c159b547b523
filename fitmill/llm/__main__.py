"""Run a corpus job from the command line: ``python -m fitmill.llm JOB DATA_DIR [NAME=VALUE]``."""

from fitmill.__main__ import collect_jobs, main
from fitmill.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
