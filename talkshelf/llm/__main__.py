"""Command-line entry point for the corpus jobs: ``python -m talkshelf.llm``."""

from talkshelf.cli import main
from talkshelf.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
