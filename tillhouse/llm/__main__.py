"""Entry point for running corpus jobs with ``python -m tillhouse.llm`` or ``spark-submit``."""

import sys

from tillhouse.cli import main
from tillhouse.llm.jobs import CORPUS_PROGRAM

if __name__ == "__main__":
    sys.exit(main(program=CORPUS_PROGRAM))
