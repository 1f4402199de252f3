"""Run a corpus job from the command line: ``python -m scoredesk.llm JOB DATA_DIR``."""

from __future__ import annotations

from scoredesk.__main__ import discover_jobs, main
from scoredesk.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
