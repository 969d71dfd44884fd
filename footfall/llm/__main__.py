"""Command-line entry point for the corpus jobs: ``python -m footfall.llm JOB DATA_DIR [options]``."""

import sys

from footfall.cli import main
from footfall.llm.queries import CORPUS_JOBS

sys.exit(main(jobs=CORPUS_JOBS))
