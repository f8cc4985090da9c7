"""Run a corpus job by name: `python -m shelfcast.llm JOB DATA_DIR [NAME=VALUE ...] [--output PATH]`."""

from shelfcast.cli import get_module_jobs, main
from shelfcast.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
