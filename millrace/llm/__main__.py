"""Runs the training-data commands as ``python -m millrace.llm``."""

from millrace.cli.main import main
from millrace.llm.commands import COMMANDS

if __name__ == "__main__":
    main(jobs=COMMANDS)
