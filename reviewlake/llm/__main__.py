"""CLI entry point: ``python -m reviewlake.llm <job> [arguments]``."""

from reviewlake.cli import main
from reviewlake.llm.commands import build_parser

if __name__ == "__main__":
    main(parser=build_parser())
