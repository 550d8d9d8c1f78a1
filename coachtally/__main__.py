"""CLI entry point for `python -m coachtally` and `spark-submit`."""

from coachtally.cli import main

if __name__ == "__main__":
    main()
