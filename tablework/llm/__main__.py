"""CLI entry point for the training data commands; see ``python -m tablework.llm --help``."""

from tablework.cli import main
from tablework.llm import commands

if __name__ == "__main__":
    main(offered=commands)
