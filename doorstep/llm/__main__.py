"""Run a corpus job from the command line."""

from doorstep.catalog import discover_jobs
from doorstep.cli import main
from doorstep.llm import jobs

main(catalog=discover_jobs(jobs))
