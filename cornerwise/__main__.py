"""CLI entry point for `python -m cornerwise` and `spark-submit`."""

from cornerwise.cli import main

if __name__ == "__main__":
    main()
