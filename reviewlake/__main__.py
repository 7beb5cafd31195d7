"""CLI entry point. This is also the script to pass to ``spark-submit``."""

from reviewlake.cli import main

if __name__ == "__main__":
    main()
