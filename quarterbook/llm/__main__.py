"""Run a corpus query from the command line: ``python -m quarterbook.llm JOB --input DIR [--output DIR]``."""

from quarterbook.__main__ import main
from quarterbook.jobs import discover_jobs
from quarterbook.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
