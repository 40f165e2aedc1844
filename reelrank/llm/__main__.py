"""``python -m reelrank.llm JOB --data FOLDER``."""

from reelrank.cli import main
from reelrank.llm import jobs
from reelrank.plans import collect_jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
